"""Corpus operators against plain Python on small made-up tables with odd rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from riskspark.llm import (byte_bpe, chat, components, decontamination, exact_dedup, jobs, near_dedup, quality,
                           secrets, sharding, substring_dedup, toxicity)
from riskspark.session import new_work_path

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def rng():
    return random.Random(4)


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts(rng):
    """Made-up documents: plain, copied, edited, empty, null and one very long text."""
    base = [sentence(rng, 120) for _ in range(20)]
    edited = [" ".join(w if rng.random() > 0.01 else "new" for w in t.split(" ")) for t in base[:8]]
    shared = sentence(rng, 60)
    return [*base, *base[:3], base[4].upper(), *edited, f"a b {shared} c", f"{shared} d", sentence(rng, 5000),
            "", None, " \n\t", "one", "One", "é ü 中文", "\x1c\x85 odd spaces"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_share_sources_evenly(docs, empty, texts):
    rows = sharding.interleave(docs.withColumn("slot", F.lit("clash")), 4, "source", "doc_id").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r["source"], r["shard"]) for r in rows)
    for source in {r["source"] for r in rows}:
        counts = [mixture[source, shard] for shard in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleave(empty, 4, "source", "doc_id").count() == 0


def test_chat_comes_back_identical(spark, rng):
    # Made-up turns, built from the template's own control strings.
    bits = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "<role>", "</role>", "</turn>", "\\", "[", "<",
            " ", "\n", "ok", "[\\INST]"]
    roles = ["user", "assistant", "system", "tool", None, "</role>"]
    turns = [(c, t, rng.choice(roles), None if rng.random() < 0.1 else "".join(rng.choices(bits, k=rng.randrange(8))))
             for c in range(150) for t in range(rng.randrange(1, 5))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    for conversation, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row["faithful"] and row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_digest_index_remembers_earlier_batches(spark, docs, empty, texts):
    index = exact_dedup.DigestIndex(spark, new_work_path(spark, "index"), 3)
    rows = exact_dedup.deduplicate(docs, index).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    want = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows} == want
    later = docs.filter("doc_id in (0, 5)").withColumn("doc_id", F.col("doc_id") + 1000)
    again = exact_dedup.DigestIndex(spark, new_work_path(spark, "other"), 3)
    assert all(r["kept"] for r in exact_dedup.deduplicate(later, again).collect())
    assert not any(r["kept"] for r in exact_dedup.deduplicate(later, index).collect())
    assert exact_dedup.deduplicate(empty, index).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
            {c: " " for c in (9, 10, 11, 12, 13)}).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(docs, size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_passages_go(docs, empty, texts):
    owners, want = {}, {}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
        windows = [tuple(words[at:at + 50]) for at in range(len(words) - 49)]
        gone = {at + j for at, w in enumerate(windows) if owners.get(w, i) < i for j in range(50)}
        for window in windows:
            owners.setdefault(window, i)
        want[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == want
    assert sum(w[1] for w in want.values()) > 300
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_benchmark_words_are_hit(spark, docs, empty, texts):
    item = " ".join(texts[30].split(" ")[10:24])
    items = spark.createDataFrame([(1, item.upper()), (2, "one"), (3, None), (None, "zzz")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert len(rows) == len(texts)
    assert (rows[30]["n_hit"], rows[30]["items"]) == (14, ["1"])
    assert rows[texts.index("one")]["n_hit"] == 1 and rows[texts.index("")]["n_words"] == 0
    left = {r["doc_id"] for r in decontamination.decontaminated(docs, items).collect()}
    assert left == {i for i, r in rows.items() if r["n_hit"] == 0}
    assert decontamination.contamination(empty, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_equal_hashes_of_other_words_are_no_hit(spark, docs, texts, monkeypatch):
    item = " ".join(texts[30].split(" ")[10:24])
    items = spark.createDataFrame([(1, item), (2, "one")], "item_id long, text string")
    wanted = sorted(decontamination.contamination(docs, items).collect())
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    assert sorted(decontamination.contamination(docs, items).collect()) == wanted


def test_secrets_are_found_by_shape_and_by_randomness(spark, rng):
    # Made-up credentials.
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strange = "".join(rng.choices(symbols, k=48))
    rows = [(1, f'é password = "{"x" * 12}" AKIA{"Z9" * 8} {"0af" * 6}'), (2, f"see {strange} there"),
            (3, "token: token: abcdefghijklmnop"), (4, "pneumonoultramicroscopicsilicovolcanoconiosis" * 2), (5, None), (6, "")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in
             secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == [("assign", 2, 26), ("access", 28, 48), ("hex", 49, 67)]
    assert found[2] == [("random", 4, 52)]
    assert found[3] == found[4] == found[5] == found[6] == []


def test_classifiers_hold_on_unseen_rows(spark, rng):
    # Made-up documents: toxic ones hold an insult, poor ones shout.
    rows = []
    for i in range(600):
        toxic, good = i % 5 == 0, i % 3 != 0
        words = sentence(rng, 60, 3000).split(" ")
        if toxic:
            words[rng.randrange(60)] = words[rng.randrange(60)] = rng.choice(["grubhead", "slimeface"])
        text = " ".join(words)
        rows.append((i, text if good else text.replace(" ", "!! "), int(toxic), int(good)))
    rows += [(900, None, 0, 1), (901, "", 0, 1), (902, "x", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    truth = {r[0]: r for r in rows}
    for module, label, place in ((toxicity, "toxic", 2), (quality, "good", 3)):
        model = module.fit(frame.filter("doc_id % 2 = 0"), label)
        scores = {r["doc_id"]: r["score"] for r in module.score(frame, model).collect()}
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
        unseen = [i for i in range(1, 600, 2)]
        assert sum((scores[i] >= 0.5) == bool(truth[i][place]) for i in unseen) > 0.97 * len(unseen)
    spans = toxicity.score(frame, toxicity.fit(frame, "toxic")).filter("doc_id = 0").first()["spans"]
    assert {rows[0][1][s["start"]:s["end"]].strip("!") for s in spans} <= {"grubhead", "slimeface"} and spans
    assert toxicity.score(frame, toxicity.fit(frame.limit(0), "toxic")).filter("score > 0.3").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no rank files here")
def test_tokens_equal_the_reference_encoder(docs, empty, texts):
    import base64
    ranks = jobs.token_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r["decoded"]).decode() == (texts[r["doc_id"]] or "") for r in rows)
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_toxicity_fit_does_not_depend_on_its_blocks(spark, monkeypatch):
    # Texts made up for the test; "zurgle" stands for an insult.
    rows = [(i, " ".join(f"w{(7 * i + j * j) % 97}" for j in range(40)) + " zurgle" * (3 * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    whole = toxicity.fit(docs, "toxic", rounds=5)
    monkeypatch.setattr(toxicity, "FIT_BLOCK", 100)
    in_blocks = toxicity.fit(docs, "toxic", rounds=5)
    assert whole.weights.any() and (whole.weights == in_blocks.weights).all()
    assert (whole.slope, whole.offset) == (in_blocks.slope, in_blocks.offset)

"""Periodic runs, tokenizer alignment and language spans against plain Python on small made-up tables."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.llm import alignment, jobs, language, periodicity

DOCS = "doc_id long, text string, runs string, language string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)


def plain_runs(words, min_length, min_repeats):
    """Every stretch of equal words a period apart that no smaller period explains."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at - start + period >= max(min_length, min_repeats * period):
                    found.append((start, at - start + period, period))
                start = at + 1
    inside = lambda a, b: b[2] < a[2] and b[0] <= a[0] and a[0] + a[1] <= b[0] + b[1]
    return sorted((r for r in found if not any(inside(r, s) for s in found)), key=lambda r: (r[0], r[2]))


def test_all_runs_of_short_sequences():
    rng = random.Random(8)
    for _ in range(400):
        root = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 9))]
        symbols = [rng.randrange(1, 4) for _ in range(rng.randrange(9))] + (root * 30)[:rng.randrange(40)] + root[1:]
        for length, repeats in ((2, 2), (12, 3)):
            found = periodicity.all_runs(symbols or [1], length, repeats)
            assert [tuple(r) for r in found.tolist()] == plain_runs(symbols or [1], length, repeats)


def test_runs_of_texts_with_odd_rows(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "b", "é", "中文", "\x1c", "word"])
    texts = [None, "", " \n\t", "one"]
    for _ in range(60):
        root = [word() for _ in range(rng.randrange(1, 12))]
        words = [word() for _ in range(rng.randrange(30))] + root * rng.randrange(12) + [word() for _ in range(5)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words * rng.choice([1, 1, 3])))
    found = {r["doc_id"]: r for r in periodicity.periodic_runs(frame(spark, texts)).collect()}
    digests = {r["doc_id"]: r for r in periodicity.run_digests(periodicity.periodic_runs(frame(spark, texts))).collect()}
    n_runs = 0
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
        runs = plain_runs(words, 24, 3)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in gone)
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert tuple(digests[i][["doc_id", "n_runs", "start", "length", "period"].index(c)] for c in (
            "n_runs", "start", "length", "period")) == (len(runs), *most)
        n_runs += len(runs)
    assert n_runs > 30
    assert periodicity.periodic_runs(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files here")
@pytest.mark.parametrize("held_pairs", [1_000_000, 40])
def test_tokens_that_end_together(spark, monkeypatch, held_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", held_pairs)
    rng = random.Random(10)
    bits = ["the", "The", "ing", " ", "  ", "\n", "é", "中文", "🙂", "0", "12", "<|endoftext|>", "</s>", "ß", "'s", "."]
    texts = [None, "", "a▁b", " ", *("".join(rng.choices(bits, k=rng.randrange(1, 60))) for _ in range(60)), "the " * 3000]
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks, model = jobs.token_ranks(), jobs.token_ranks(name=jobs.PIECES_FILE)
    # Byte ends of the first tokenizer's tokens come from its own table, decoded token by token.
    size_a = alignment.RankedTokens(ranks).size
    size_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in range(32000)]
    want, links, uses = {}, {}, Counter()
    for i, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text and "▁" not in text else []
        b = second.encode(text) if a else []
        ends = [{}, {}]
        for ids, sizes, seen in ((a, size_a, ends[0]), (b, size_b, ends[1])):
            at = 0
            for place, token in enumerate(ids):
                at += int(sizes[token])
                seen[at] = place
        groups, from_a, from_b, links[i] = [], 0, 0, []
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0][cut] + 1, ends[1][cut] + 1
            groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            from_a, from_b = to_a, to_b
            links[i].append((a[to_a - 1], b[to_b - 1]))
        uses.update(links[i])
        want[i] = (len(a), len(b), ";".join(groups))
    most = Counter()
    for (_, b), n in uses.items():
        most[b] = max(most[b], n)
    aligned = alignment.align(frame(spark, texts), ranks, model)
    rows = alignment.with_link_support(aligned).collect()
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"]) for r in rows} == want
    assert {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in rows} == {
        i: (len(own), sum(uses[link] == most[link[1]] for link in own), sum(uses[link] for link in own))
        for i, own in links.items()}
    assert alignment.with_link_support(aligned.limit(0)).count() == 0


def test_languages_of_mixed_and_odd_texts(spark):
    rng = random.Random(11)
    syllables = {"aa": "ka lo mi re tun", "bb": "schi ger ung ach oef", "cc": "ка ло ми ре тун"}
    word = lambda name: "".join(rng.choices(syllables[name].split(), k=rng.randrange(1, 4)))
    speak = lambda name, n: " ".join(word(name) for _ in range(n))
    known = [(i, speak(name, 50), name) for i, name in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 $$ --", None), (903, speak("aa", 40), None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 2 = 0"), "lang")
    mixed = f'{speak("aa", 60)}. {speak("cc", 30)}! {speak("bb", 20)}'
    more = spark.createDataFrame([(1000, mixed, None)], docs.schema)
    found = {r["doc_id"]: r for r in language.identify(docs.union(more).withColumn("share", F.lit("x")), model).collect()}
    assert all(found[i]["language"] == name for i, _, name in known)
    assert [found[i]["language"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    spans = found[1000]["spans"]
    assert [s["language"] for s in spans] == ["aa", "cc", "bb"] and found[1000]["language"] == "aa"
    assert mixed[spans[1]["start"]:spans[1]["end"]] == mixed.split(". ")[1].split("!")[0]
    nothing = language.fit(docs.limit(0), "lang")
    assert {r["language"] for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0

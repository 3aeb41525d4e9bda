"""The whole corpus pipeline over a small made-up folder with odd rows."""

import hashlib
import os
import random

import pytest

import corpus_pipeline
from riskspark.llm import jobs


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no rank files here")
def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(12)
    speak = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    # Made-up insults mark the toxic documents.
    texts = {i: speak(4000 if i % 30 == 1 else 80) for i in range(300)}
    toxic = set(range(0, 300, 6))
    for i in toxic:
        words = texts[i].split(" ")
        words[5], words[40], words[70] = "grubhead", "slimeface", "grubhead"
        texts[i] = " ".join(words)
    item = speak(20)
    texts |= {400: texts[1].upper(), 401: texts[2] + " more", 402: f"{speak(30)} {item} {speak(30)}", 403: None,
              404: "", 405: "é 中文 \x00 end", 406: speak(9000)}
    spark.createDataFrame([(i, t, "en", None, 7) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, contaminated int"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the last stays, of near ones the first; null and empty count as equal texts.
    gone = toxic | {1, 401, 402, 403}
    assert set(texts) - set(kept) == gone
    assert all(r["decoded_sha256"] == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, r in kept.items())
    assert all(r["n_tokens"] == len(r["ids"]) for r in kept.values())


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="no tables here")
def test_jobs_return_a_row_per_document(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for job in (jobs.shard_corpus, jobs.near_duplicates, jobs.exact_duplicates, jobs.repeated_passages,
                jobs.benchmark_hits, jobs.toxicity_scores, jobs.secret_spans, jobs.quality_scores,
                jobs.document_languages):
        rows = job(spark, small_dir).select("doc_id").collect()
        assert len(rows) == len(set(rows)) == n, job.__name__

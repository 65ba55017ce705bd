"""The whole pipeline over small made-up documents."""

import os
import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("lor", "mer", "tan", "vis", "quo") for b in ("a", "en", "ilo", "us") for c in ("", "na", "tel", "rim")]


def text(seed, n=90):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + "." * (k % 9 == 8) for k in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_removes_rows_not_ids(spark, tmp_path):
    copy = text(1) + " tail"
    rows = [(k, text(k)) for k in range(1, 40)]
    # A near copy shares its id with another text; nulls, empty texts and a benchmark passage go.
    rows += [(100, copy), (100, text(50)), (101, None), (102, ""), (103, text(51) + " " + text(60, 30)), (None, text(52))]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(60, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()
    # The library's normaliser may change spaces only.
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([*((k, text(k)) for k in range(1, 40)), (100, text(50)), (0, text(52))])

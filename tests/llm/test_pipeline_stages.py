"""Stages of the corpus pipeline, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_toxic_documents_go_whatever_the_type_of_their_ids(spark, tmp_path, id_type):
    random = np.random.default_rng(0)
    docs = []
    for i in range(300):
        words = ["".join(random.choice(["th", "er", "on", "an", "re"], random.integers(1, 4))) for _ in range(40)]
        if i % 5 == 0:
            words[i % 40] = "vile!"
        docs.append((i, " ".join(words)))
    docs += [(1000, None), (1001, ""), (None, "the then")]
    spark.createDataFrame(docs, f"doc_id {id_type}, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(300) if i % 2] + [(i, 1) for i in range(0, 300, 10)]
    spark.createDataFrame(labels, f"doc_id {id_type}, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, stored, str(tmp_path))
    assert kept.schema == stored.schema
    # Scoring is over before texts are joined, so that both never need memory together.
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()
    assert {tuple(r) for r in kept.collect()} == {d for d in docs if "vile!" not in (d[1] or "")}

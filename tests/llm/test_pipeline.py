"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import corpus_pipeline
from tessera.sources.tables import read_table

SCHEMA = "doc_id long, text string"


def test_one_near_duplicate_stays_without_unique_ids(spark, sf01):
    first, second, third = (" ".join(f"{name}{k}" for k in range(60)) for name in ("a", "b", "c"))
    rows = [(5, first), (5, first), (None, first + " more"), (None, second), (None, second), (9, third), (7, third), (7, "other words"), (None, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), sf01)
    assert kept.columns == ["doc_id", "text"]
    want = [(5, first), (None, second), (7, third), (7, "other words"), (None, None), (None, "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_benchmark_leaks_go_without_unique_ids(spark, sf01):
    item = max((r.text for r in read_table(spark, sf01, "benchmark").collect() if r.text), key=len)
    rows = [(None, item), (3, item), (3, "clean words under the same id"), (None, "clean words"), (4, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), sf01)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows[2:], key=repr)

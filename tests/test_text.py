import pytest
from pyspark.sql import functions as F

from tessera.plans import text as plans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    from tessera.operators import text as ops
    from tessera.sources.tables import read_table

    d = f"{data_root}/{folder}"
    lines = read_table(spark, d, "text_lines")
    assert_matches_sql(ops.word_count(lines), d, plans.WORD_COUNT_SQL)
    assert_matches_sql(ops.word_count(lines, unicode_space=True), d, plans.UNICODE_WORD_COUNT_SQL)
    assert_matches_sql(plans.python_streaming_word_count(spark, d), d, plans.UNICODE_WORD_COUNT_SQL)
    assert_matches_sql(plans.partial_count_merge(spark, d), d, plans.PARTIAL_COUNT_MERGE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_words_within_tolerance(spark, data_root, folder):
    from tests.oracle import duckdb_rows

    d = f"{data_root}/{folder}"
    exact = dict(duckdb_rows(d, plans.EXACT_DISTINCT_WORDS_SQL))
    got = {r.file_name: r.approx_distinct for r in plans.distinct_words_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        if n < 1000:
            assert got[f] == n
        else:
            assert abs(got[f] - n) <= 0.05 * n


def test_distinct_words_large_group_uses_the_sketch(spark):
    from tessera.operators import text as ops

    lines = spark.range(20000).select(F.lit("big").alias("file_name"), F.concat(F.lit("w"), F.col("id").cast("string")).alias("line"))
    small = spark.createDataFrame([("small", "a b a"), ("empty", "  \t ")], "file_name string, line string")
    got = {r.file_name: r.approx_distinct for r in ops.distinct_words_approx(lines.unionByName(small)).collect()}
    assert got["small"] == 2 and got["empty"] == 0
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_tokenizers_differ_on_nbsp_and_case(spark):
    from tessera.operators import text as ops

    # Made-up lines: a non-breaking space, a trailing carriage return, mixed case.
    df = spark.createDataFrame([("Ri ri x\r",), ("  lead\tTab",)], "line string")
    plain = {r.word: r.n for r in ops.word_count(df).collect()}
    uni = {r.word: r.n for r in ops.word_count(df, unicode_space=True).collect()}
    assert plain == {"Ri": 1, "ri x": 1, "lead": 1, "Tab": 1}
    assert uni == {"Ri": 1, "ri": 1, "x": 1, "lead": 1, "Tab": 1}


def test_sum_counts_edge_lines(spark):
    from tessera.operators import text as ops

    df = spark.createDataFrame(
        [("a\t1",), (" a\t2 ",), ("b\tmany",), ("no tab here",), ("c\t-3",), ("c\t+4",), ("d\t1\t2",)], "line string"
    )
    assert {r.word: r.n for r in ops.sum_counts(df).collect()} == {"a": 3, "c": 1}


def test_map_reduce_equals_builtin_and_without_combiner(spark, sf01):
    from tessera.operators import mapreduce
    from tessera.operators import text as ops
    from tessera.sources.tables import read_table

    lines = read_table(spark, sf01, "text_lines").select("line")
    builtin = {r.word: r.n for r in ops.word_count(lines).collect()}

    def plain_mapper(line):
        import re

        return ((w, 1) for w in re.split(r"[ \t\n\r\f]+", line or "") if w)

    for combiner in (None, mapreduce.sum_reducer):
        out = mapreduce.python_map_reduce(lines, plain_mapper, mapreduce.sum_reducer, combiner=combiner)
        assert {r.key: r.value for r in out.collect()} == builtin

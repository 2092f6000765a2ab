from pyspark.sql import functions as F

from tessera.operators.joins import dimension_join, hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: key 1 holds most rows, key 9 has no dimension row, one NULL key.
    fact = spark.range(2000).select(
        F.when(F.col("id") < 1500, F.lit(1)).when(F.col("id") == 7, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    ).unionByName(spark.createDataFrame([(9, -1)], "k bigint, v bigint"))
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(0, 50) if i != 9], "k bigint, name string")
    assert [r.k for r in hot_keys(fact, "k", 0.1).collect()] == [1]
    got = sorted(tuple(r) for r in salted_join(fact, dim, "k", hot_share=0.1, spread=4).collect())
    want = sorted(tuple(r) for r in fact.join(dim, "k").collect())
    assert got == want



def test_dimension_join_broadcasts_small_and_salts_large(spark):
    fact = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k bigint, name string")
    small = dimension_join(fact, dim, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = dimension_join(fact, dim, "k", spread=4)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "_salt" in plan
        assert sorted(map(tuple, large.collect())) == sorted(map(tuple, fact.join(dim, "k").collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

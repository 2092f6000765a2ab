"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a third of a
large table makes one task do a third of the work. ``salted_join`` spreads such keys:
their fact rows get a salt from a hash of the row, their dimension rows are repeated once
per salt value, and the join runs on ``(key, salt)``. The hot keys are found with a
partial aggregate over the key column alone; at most ``1 / hot_share`` keys can be hot,
which bounds what is broadcast and replicated whatever the size of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, hot_share: float = 0.01) -> DataFrame:
    """The non-NULL values of ``key`` holding more than ``hot_share`` of ``fact``'s rows."""
    keys = fact.select(key)
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = keys.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") > total * F.lit(hot_share)).select(key)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    hot: DataFrame | None = None,
    hot_share: float = 0.01,
    spread: int = 32,
) -> DataFrame:
    """Inner equi-join of ``fact`` and ``dim`` on ``key`` with hot keys spread over
    ``spread`` tasks each. Equals ``fact.join(dim, key)``.

    ``hot`` may give the hot keys (for example found once on a larger input); otherwise
    they are found on ``fact``. ``dim`` should hold few rows per key.
    """
    hot_set = F.broadcast((hot if hot is not None else hot_keys(fact, key, hot_share)).withColumn("_hot", F.lit(True)))
    fact_cols = fact.columns
    salted_fact = (
        fact.join(hot_set, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.lit(spread))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salted_dim = (
        dim.join(hot_set, key, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return salted_fact.join(salted_dim, [key, "_salt"]).drop("_salt")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and statistics; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast size limit in bytes (negative when broadcasting is off)."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip()
    if value.startswith("-"):
        return -1
    return int(df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value))


def dimension_join(
    fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame | None = None, spread: int = 32
) -> DataFrame:
    """Inner equi-join of a large ``fact`` with a ``dim`` table on ``key``.

    When ``dim``'s estimated size is within the session's broadcast limit it is
    broadcast, so the fact is not shuffled at all and no key can be skewed; beyond it the
    join is salted on the hot keys (``salted_join``).
    """
    limit = broadcast_limit(dim)
    if 0 <= estimated_bytes(dim) <= limit:
        return fact.join(F.broadcast(dim), key)
    return salted_join(fact, dim, key, hot=hot, spread=spread)

"""From raw documents to a sharded training corpus.

The stages run in order; each takes what the one before it kept, written as Parquet and
read again, so a lost executor never costs more than one stage. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, minhash, mixing, quality, sharding
from tessera.session import fresh_path, materialize
from tessera.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]
N_SHARDS = 16


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of each row's own, as ids can be missing or repeated.
    Stored, since a row computed again could get another number."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below one half. Null and empty
    texts are judged like others, by their empty structure."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"), "quality", F.lit(True), ["n_chars"])
    return quality.score_quality(docs, model, ["n_chars"], score_col="_quality").where("_quality >= 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, directly or over others,
    keeps the one with the least id; one without an id only if none has any. Of rows that
    repeat an id, one is kept too. Documents without words are all kept."""
    rows = _keyed(docs)
    groups = minhash.near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", "_row")).alias("least")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(least).select("least._row")
    # The numbers are hashed, not sorted, so texts are shuffled once and never sorted.
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item with a similarity of 0.8 or more, whether
    or not they have an id of their own."""
    rows = _keyed(docs)
    leaks = decontaminate.benchmark_matches(rows, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct().hint("shuffle_hash"), "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources' words have the target weights; a document taken
    twice is two rows, one not taken is none."""
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``, the place in it; shards hold nearly equal bytes."""
    sized = docs.withColumn("_size", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    return sharding.shard_by_bytes(sized, N_SHARDS, fresh_path(spark, "slot-map"), size_col="_size").drop("_size", "virtual_slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Mixing sources to target weights by hash thresholds, in built-in Spark functions alone.

Every document has a fixed point on a line, a hash of its id. A source contributes the
documents below its threshold, so choosing a mix means finding one number per source. The
words of each source are summed by hash bucket; running sums show the bucket in which its
budget ends, and only that bucket is split and summed again. No documents are sorted, a
smaller budget always takes a subset of a larger one, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import dimension_join
from tessera.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a point, and how many of them each histogram resolves.
POINT_BITS, STEP_BITS = 48, 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Equal for equal sources, and never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _point(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - POINT_BITS)


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source ``(source, source_size)``.

    The sources, in code-point order with null last, take ``weights`` in turn and share
    ``share`` times all words. A source gets at most ``most`` times its own words; what it
    cannot take is shared by weight among the rest, until none is above. In the end all
    sources below their cap get the same number of words per unit of weight, and those
    capped are the ones with the fewest words per weight, so one running sum finds it.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
    # The level rises while the next source is filled up too early, and falls after that.
    level = F.max("level").over(everything)
    return ranked.withColumn("target", F.least("cap", level * F.col("weight"))).drop("cap", "level", "weight")


def mixing_plan(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0, size: Column | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per source: its words (``size``, by default those of ``text``), its target, how often every document is taken
    (``whole``) and below which point one time more (``threshold``)."""
    sized = materialize(
        docs.select(F.col(source_col).cast("string").alias("source"), _point(F.col(id_col), seed).alias("point"), (word_count(F.col("text")) if size is None else size).alias("size")),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(0)
    plan = source_targets(totals, weights, share, most).withColumn("whole", whole.cast("long"))
    plan = plan.withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    plan = materialize(plan.withColumn("threshold", F.lit(0).cast("long")).withColumn("key", _source_key(F.col("source"))), "plan")

    bits, inside = POINT_BITS, sized.withColumn("key", _source_key(F.col("source"))).select("key", "point", "size")
    while bits:
        bits -= STEP_BITS
        # "threshold" is where the boundary bucket begins; only its documents are read on.
        width = 1 << (bits + STEP_BITS)
        edges = plan.select("key", F.col("threshold").alias("low"))
        found = dimension_join(inside, edges, "key").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("low") + F.lit(width)))
        sums = found.groupBy("key", F.shiftright("point", bits).alias("bucket")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        sums = sums.withColumn("upto", upto).join(plan.select("key", "rest"), "key")
        # The last histogram ends at the nearer side of the bucket in which the budget ends.
        fits = F.col("upto") <= F.col("rest") if bits else F.col("upto") - F.col("size") / 2 <= F.col("rest")
        ended = sums.groupBy("key").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("used"),
            F.min(F.when(~fits, F.col("bucket"))).alias("next"),
            F.max("bucket").alias("last"),
        )
        start = F.shiftleft(F.coalesce("next", F.col("last") + 1), bits)
        plan = materialize(
            plan.join(ended, "key", "left")
            .withColumn("threshold", F.coalesce(start, "threshold"))
            .withColumn("rest", F.col("rest") - F.coalesce("used", F.lit(0)))
            .drop("used", "next", "last"),
            "plan",
        )
    return plan.select("key", "source_size", "target", "whole", "threshold")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0, size: Column | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with ``copies``, the number of times that the mix takes each document, and
    ``source_size`` and ``target``, the words of its source and those wanted of it.

    Documents are taken whole, at most ``most`` times rounded up, and each source comes
    within about half a document of its target. A null source is a source of its own; null
    and empty texts have no words, so whether they are taken changes nothing. Rows that
    repeat an id are taken alike. Columns of ``docs`` with the three new names are replaced.
    """
    docs = docs.drop("copies", "source_size", "target", "_source_key")
    plan = mixing_plan(docs, weights, share, most, seed, size, id_col, source_col).withColumnRenamed("key", "_source_key")
    joined = dimension_join(docs.withColumn("_source_key", _source_key(F.col(source_col))), plan, "_source_key")
    extra = (_point(F.col(id_col), seed) < F.col("threshold")).cast("long")
    return joined.withColumn("copies", F.col("whole") + extra).select(*docs.columns, "copies", "source_size", "target")

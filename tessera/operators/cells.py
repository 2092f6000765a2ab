"""Sparse keyed tables stored as cells.

A table is a long DataFrame ``(row_key, family, qualifier, value, version)``: one row per
stored cell version. Rows differ in which qualifiers they hold, so a wide view is built
only when asked for (``cells_scan``). Families are declared when a table is created and a
cell of another family is refused.

Every read first resolves versions: per ``(row_key, family, qualifier)`` the largest
version wins, and on a version tie the greater value. That is ``max`` of the struct
``(version, value)``, an algebraic aggregate, so a hot cell with many versions collapses
in the partial aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import lenient_amount
from tessera.session import materialize

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
CELL_KEY = ["row_key", "family", "qualifier"]

PRODUCT_QUALIFIERS = ["date", "time", "town", "product", "price", "payment", "quantity"]


def resolve(cells: DataFrame) -> DataFrame:
    """One row per cell with its newest value (largest version, then greatest value)."""
    newest = F.max(F.struct("version", "value")).alias("newest")
    return cells.groupBy(*CELL_KEY).agg(newest).select(
        *CELL_KEY, "newest.value", "newest.version"
    )


def check_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Fails the job on a cell whose family is not in ``families``."""
    declared = F.col("family").isin(*families)
    guard = F.when(
        ~declared | F.col("family").isNull(),
        F.raise_error(F.concat(F.lit("undeclared column family: "), F.coalesce(F.col("family"), F.lit("NULL")))),
    )
    return cells.select(*[F.coalesce(guard, F.col(c)).alias(c) if c == "family" else F.col(c) for c in CELL_COLUMNS])


def declared_only(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """The cells whose family is declared; the others are refused and not stored."""
    return cells.where(F.col("family").isin(*families))


def cells_upsert(cells: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Merges ``updates`` into ``cells``: each cell keeps its newest value, and the other
    cells of a row are untouched. Applying it to its own output changes nothing."""
    merged = cells if updates is None else cells.unionByName(updates.select(*CELL_COLUMNS))
    return resolve(merged)


def _keys_frame(spark: SparkSession, keys: DataFrame | Iterable[str]) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).alias("row_key"))
    return spark.createDataFrame([(k,) for k in keys], "row_key string")


def cells_lookup(
    cells: DataFrame, keys: DataFrame | Iterable[str], column: str | None = None
) -> DataFrame:
    """Resolved cells of the rows named in ``keys``, or only their ``family:qualifier``
    cell when ``column`` is given. Absent keys give no rows; repeated keys give each cell
    once (the keys join as a semi-join)."""
    wanted = _keys_frame(cells.sparkSession, keys)
    if column is not None:
        family, _, qualifier = column.partition(":")
        cells = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    # Versions are merged first, so a row with very many of them joins as a few cells.
    return resolve(cells).join(wanted, "row_key", "left_semi")


def cells_scan(
    cells: DataFrame,
    family: str = "cf",
    qualifiers: Sequence[str] = tuple(PRODUCT_QUALIFIERS),
    where: Column | str | None = None,
) -> DataFrame:
    """One wide row per row key holding a cell of ``family``, a column per qualifier
    (NULL where absent), optionally kept only where ``where`` holds on the wide row. The
    qualifier list is explicit, so the pivot is one aggregate."""
    resolved = resolve(cells.where(F.col("family") == family))
    wide = resolved.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )
    if where is None:
        return wide
    return wide.where(F.expr(where) if isinstance(where, str) else where)


def cells_row_count(cells: DataFrame) -> DataFrame:
    """Number of rows (distinct row keys), not cells."""
    return cells.select("row_key").distinct().agg(F.count(F.lit(1)).alias("n_rows"))


def price_total(cells: DataFrame, column: str = "cf:price") -> DataFrame:
    """Rows of the column's family and the sum of the column's parsed amounts, in one scan.

    Amounts parse leniently: ``1,5`` is 1.5; missing, empty or unreadable values count 0.
    """
    family, _, qualifier = column.partition(":")
    per_row = (
        resolve(cells.where(F.col("family") == family))
        .groupBy("row_key")
        .agg(F.sum(F.when(F.col("qualifier") == qualifier, lenient_amount(F.col("value")))).alias("amount"))
    )
    return per_row.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
    )


def price_quantity_total(cells: DataFrame, family: str = "cf") -> DataFrame:
    """Sum over product rows of parsed price times parsed quantity (absent counts 0)."""
    per_row = (
        resolve(cells.where(F.col("family") == family))
        .groupBy("row_key")
        .agg(
            F.sum(F.when(F.col("qualifier") == "price", lenient_amount(F.col("value")))).alias("price"),
            F.sum(F.when(F.col("qualifier") == "quantity", lenient_amount(F.col("value")))).alias("quantity"),
        )
    )
    amount = F.coalesce(F.col("price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(0.0))
    return per_row.agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"))


def number_rows(df: DataFrame, order: Sequence[str], width: int = 10, name: str = "row_key") -> DataFrame:
    """Adds ``name``: the row's 1-based position in ascending ``order`` (NULL first), as
    zero-padded text of ``width`` digits.

    The rows are range-partitioned and sorted, tagged with their partition and position,
    and written once to the shared folder (so the numbering cannot change if a task is
    recomputed); each row's number is its partition's offset plus its index within the
    partition. Only the per-partition
    row counts, one row per partition, are combined in one place.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    placed = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    placed = materialize(placed, "numbered_rows")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    position = (
        F.coalesce(F.col("_before"), F.lit(0))
        + (F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33))
        + F.lit(1)
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.lpad(position.cast("string"), F.greatest(F.lit(width), F.length(position.cast("string"))), F.lit("0")))
        .drop("_part", "_id", "_before")
    )


def cells_from_fields(
    df: DataFrame, key: str, fields: dict[str, str], family: str = "cf", version: int = 0
) -> DataFrame:
    """One cell per non-NULL field: ``fields`` maps each column to its qualifier."""
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value")) for c, q in fields.items()]
    )
    return (
        df.select(F.col(key).alias("row_key"), F.inline(entries))
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value", F.lit(version).cast("bigint").alias("version"))
    )

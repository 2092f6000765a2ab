"""Cell tables in the catalog.

A cell table is an external Parquet table ``(row_key, qualifier, value, version, family)``
partitioned by family, so a read of one family touches only that family's files. The
declared families are kept in the table property ``cell.families``; a put refuses cells
of any other family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, check_families, declared_only, resolve

FAMILIES_PROPERTY = "cell.families"


def create_cell_table(
    spark: SparkSession, table: str, families: Sequence[str], location: str
) -> None:
    """Creates ``table`` at ``location`` with the declared ``families``, replacing any
    table of that name. Only the catalog entry of an old table is replaced: its files are
    left where they are, and a table that owns its files (a managed table) is refused."""
    if spark.catalog.tableExists(table):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Type").collect()
        if kind and kind[0].data_type.strip().upper() == "MANAGED":
            raise ValueError(f"{table} owns its data; drop it explicitly before replacing it")
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"""CREATE TABLE {table} (row_key STRING, qualifier STRING, value STRING,
            version BIGINT, family STRING)
            USING parquet PARTITIONED BY (family) LOCATION '{location}'
            TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{",".join(families)}')"""
    )


def declared_families(spark: SparkSession, table: str) -> list[str]:
    props = spark.sql(f"SHOW TBLPROPERTIES {table} ('{FAMILIES_PROPERTY}')").collect()
    return [f for f in props[0].value.split(",") if f]


def put_cells(spark: SparkSession, table: str, cells: DataFrame, on_undeclared: str = "skip") -> None:
    """Appends ``cells`` to ``table``. A cell of an undeclared family is refused: with
    ``on_undeclared='skip'`` it is not stored, with ``'error'`` it fails the job."""
    families = declared_families(spark, table)
    if on_undeclared == "error":
        accepted = check_families(cells, families)
    elif on_undeclared == "skip":
        accepted = declared_only(cells, families)
    else:
        raise ValueError(f"on_undeclared must be 'skip' or 'error', not {on_undeclared!r}")
    (
        accepted.select("row_key", "qualifier", "value", F.col("version").cast("bigint"), "family")
        .write.insertInto(table)
    )


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """All stored cell versions of ``table``."""
    return spark.table(table).select(*CELL_COLUMNS)


def get_row(spark: SparkSession, table: str, row_key: str) -> DataFrame:
    """The resolved cells of one row; an absent key gives no rows."""
    return resolve(read_cells(spark, table).where(F.col("row_key") == F.lit(row_key)))


ROW_KEY_FIELD = "ROW_KEY"


def read_cells_file(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",", version: int = 0
) -> DataFrame:
    """Cells of a delimited bulk-load file.

    ``columns`` names each field in order: ``ROW_KEY`` for the row key, otherwise
    ``family:qualifier``. Every field present gives one cell (an empty field gives an
    empty value). Lines whose key field is missing or empty, or that have more fields than
    ``columns``, are skipped; a line with fewer fields gives cells for the fields it has.
    """
    if list(columns).count(ROW_KEY_FIELD) != 1:
        raise ValueError(f"columns must name the row key once as {ROW_KEY_FIELD!r}")
    key_at = list(columns).index(ROW_KEY_FIELD)
    sep_re = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.regexp_replace(F.col("value"), r"\r\z", ""), sep_re, -1)
    usable = (F.size(parts) <= len(columns)) & (F.size(parts) > key_at) & (F.get(parts, key_at) != "")
    cells = []
    for i, name in enumerate(columns):
        if i == key_at:
            continue
        family, _, qualifier = name.partition(":")
        cells.append(
            F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), F.get(parts, i).alias("value"))
        )
    return (
        lines.where(usable)
        .select(F.get(parts, key_at).alias("row_key"), F.inline(F.array(*cells)))
        .where(F.col("value").isNotNull())
        .select("row_key", "family", "qualifier", "value", F.lit(version).cast("bigint").alias("version"))
    )

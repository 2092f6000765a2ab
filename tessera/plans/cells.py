"""Keyed-table jobs over ``store_cells``: merge versions, look up, scan and total.

``store_cells`` holds every stored cell version of the product rows (family ``cf``) and
the user rows (families ``personal`` and ``professional``). The ``*_SQL`` constants state
each job in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cells as ops
from tessera.session import fresh_name, fresh_path, materialize
from tessera.sources import cell_tables
from tessera.sources.tables import read_table

RESOLVED_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM store_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1"""

_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _finite(v: str) -> str:
    t = f"trim({v}, ' ' || chr(9))"
    return f"CASE WHEN regexp_full_match({t}, {_NUM}) AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"


def amount_sql(v: str) -> str:
    """DuckDB form of the lenient amount: number, else with commas as dots, else 0."""
    return f"coalesce({_finite(v)}, {_finite(f'replace({v}, chr(44), chr(46))')}, 0.0)"


PRODUCT_PRICE_TOTAL_SQL = f"""
WITH r AS ({RESOLVED_CELLS_SQL}), c AS (SELECT * FROM r WHERE family = 'cf')
SELECT COUNT(DISTINCT row_key) AS n_rows,
       coalesce(SUM(CASE WHEN qualifier = 'price' THEN {amount_sql('value')} END), 0.0) AS total
FROM c"""

PRICE_QUANTITY_TOTAL_SQL = f"""
WITH r AS ({RESOLVED_CELLS_SQL}),
p AS (SELECT row_key,
             coalesce(MAX(CASE WHEN qualifier = 'price' THEN {amount_sql('value')} END), 0.0) AS price,
             coalesce(MAX(CASE WHEN qualifier = 'quantity' THEN {amount_sql('value')} END), 0.0) AS quantity
      FROM r WHERE family = 'cf' GROUP BY row_key)
SELECT coalesce(SUM(price * quantity), 0.0) AS total FROM p"""

CELLS_SCAN_SQL = f"""
WITH r AS ({RESOLVED_CELLS_SQL})
SELECT row_key, {', '.join(f"MAX(CASE WHEN qualifier = '{q}' THEN value END) AS {q}" for q in ops.PRODUCT_QUALIFIERS)}
FROM r WHERE family = 'cf' GROUP BY row_key"""

CELLS_UPSERT_SQL = RESOLVED_CELLS_SQL

CELLS_LOOKUP_ALL_KEYS_SQL = RESOLVED_CELLS_SQL

USER_CELLS_PUT_GET_SQL = f"""
SELECT * FROM ({RESOLVED_CELLS_SQL})
WHERE family IN ('personal', 'professional') AND row_key = 'user0000000000'"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_cells").select(*ops.CELL_COLUMNS)


def cells_upsert(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merges every cell's versions into its newest value and writes the merged table to
    a new location; returns the merged table read back."""
    path = out_path or fresh_path(spark, "cells_merged")
    ops.cells_upsert(_cells(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cells_lookup(
    spark: SparkSession, data_dir: str, keys: list[str] | None = None, column: str | None = None
) -> DataFrame:
    """Resolved cells of the given row keys (every stored row key when none are given),
    or only their ``family:qualifier`` cell."""
    cells = _cells(spark, data_dir)
    wanted = cells.select("row_key").distinct() if keys is None else keys
    return ops.cells_lookup(cells, wanted, column)


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per product row with its resolved ``cf`` cells as columns."""
    return ops.cells_scan(_cells(spark, data_dir))


def product_price_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows and the sum of their prices, reading the cells once."""
    return ops.price_total(_cells(spark, data_dir), "cf:price")


def price_quantity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of price times quantity over the product rows."""
    return ops.price_quantity_total(_cells(spark, data_dir))


CELLS_ROW_COUNT_SQL = "SELECT COUNT(DISTINCT row_key) AS n_rows FROM store_cells"


def cells_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows (distinct row keys), not cells."""
    return ops.cells_row_count(_cells(spark, data_dir))


def user_cells_put_get(
    spark: SparkSession, data_dir: str, row_key: str = "user0000000000"
) -> DataFrame:
    """Creates a user table with families ``personal`` and ``professional``, puts the
    stored cells into it (cells of other families are refused), and gets one row back."""
    db = fresh_name("cells")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_path(spark, db)}'")
    table = f"{db}.users"
    cell_tables.create_cell_table(spark, table, ["personal", "professional"], fresh_path(spark, "users"))
    cell_tables.put_cells(spark, table, _cells(spark, data_dir), on_undeclared="skip")
    return cell_tables.get_row(spark, table, row_key)


def import_cells(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    fields: dict[str, str],
    table: str,
    location: str,
    family: str = "cf",
) -> DataFrame:
    """Bulk-loads ``rows`` into a new cell table: ``key`` is the row key, each column of
    ``fields`` becomes a cell of ``family`` with the mapped qualifier (NULL fields give no
    cell). Replaces any table named ``table``; returns the stored cells."""
    cell_tables.create_cell_table(spark, table, [family], location)
    cells = ops.cells_from_fields(rows, key, fields, family, 0)
    cell_tables.put_cells(spark, table, cells, on_undeclared="error")
    return cell_tables.read_cells(spark, table)


#: The fields of a purchase file.
PURCHASE_COLUMNS = [cell_tables.ROW_KEY_FIELD, *(f"cf:{q}" for q in ("date", "time", "town", "product", "price", "payment"))]


def _imported_products(spark: SparkSession, path: str) -> str:
    """A new products table with the cells of the purchase files at ``path``. Where lines give
    the same cell, one value is stored: the greater one."""
    db = fresh_name("products")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_path(spark, db)}'")
    table = f"{db}.products"
    cell_tables.create_cell_table(spark, table, ["cf"], fresh_path(spark, "products"))
    cell_tables.put_cells(spark, table, ops.resolve(cell_tables.read_cells_file(spark, path, PURCHASE_COLUMNS)), on_undeclared="error")
    return table


def cells_import_file(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-loads purchase files into a new products table and returns its cells. Lines without
    a row key or any other field, or with too many fields, are skipped."""
    return cell_tables.read_cells(spark, _imported_products(spark, path))


def product_store_run(spark: SparkSession, path: str, row_key: str = "8", town: str = "New york") -> tuple[DataFrame, DataFrame]:
    """Imports purchase files into a products table, counts its rows and sums their prices, then
    changes the town of one row. Returns the totals from before the change, and the cells of
    that row after it; a row that did not exist has just its town."""
    table = _imported_products(spark, path)
    # Stored before the table changes.
    totals = materialize(ops.price_total(cell_tables.read_cells(spark, table), "cf:price"), "product-totals")
    change = spark.createDataFrame([(row_key, "cf", "town", town, 1)], "row_key string, family string, qualifier string, value string, version long")
    cell_tables.put_cells(spark, table, change, on_undeclared="error")
    return totals, cell_tables.get_row(spark, table, row_key)

"""Reading the Parquet tables a job starts from.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads are
lazy: Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

"""Catalog tables: create, append, partition, bucket, and check what was loaded.

Tables are data-source tables ``USING parquet`` in a database whose location is on shared
storage, so they outlive any executor. Partitioned writes repartition on the partition
columns first, so each partition value is written by one task into one file instead of a
small file per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The directory name Spark gives a NULL (or empty) partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables this process created; only these may have their contents replaced.
_created_here: set[str] = set()


def _remember(df: DataFrame, table: str) -> None:
    if not df.sparkSession.catalog.tableExists(table):
        _created_here.add(table)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Creates ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def load_table(df: DataFrame, table: str) -> None:
    """Appends ``df`` to ``table``, creating the table if absent. Loading twice doubles
    the rows, as appending a file to a table does."""
    _remember(df, table)
    df.write.mode("append").format("parquet").saveAsTable(table)


def load_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    schema: str,
    sep: str = ",",
    header: bool = False,
) -> None:
    """Reads the delimited file at ``path`` with ``schema`` and appends it to ``table``,
    creating the table if absent."""
    from tessera.sources.delimited import delimited_scan

    load_table(delimited_scan(spark, path, schema, sep=sep, header=header, trim=False), table)


def catalog_partitions(spark: SparkSession, table: str) -> list[str]:
    """The partitions of ``table`` as the catalog lists them (``column=value``)."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _shares(df: DataFrame, cols: Sequence[str], rows_per_task: int) -> tuple[DataFrame, Column]:
    """``df``, and a number that deals the rows of any value of ``cols`` with more than
    ``rows_per_task`` rows out to as many tasks as it needs. It comes from a hash of the
    row, so a retried task writes the same rows."""
    large = df.groupBy(*cols).count().where(F.col("count") > rows_per_task)
    large = large.select(F.struct(*cols).alias("_value"), F.ceil(F.col("count") / rows_per_task).alias("_shares"))
    # Fewer values than total rows / rows_per_task are this large.
    joined = df.join(F.broadcast(large), F.struct(*cols).eqNullSafe(F.col("_value")), "left").drop("_value")
    return joined, F.pmod(F.xxhash64(*df.columns), F.coalesce("_shares", F.lit(1)))


def partitioned_insert(df: DataFrame, table: str, by: Sequence[str], rows_per_task: int = 5_000_000) -> None:
    """Appends ``df`` to ``table`` partitioned by ``by``, taking partition values from the
    data (dynamic partitioning).

    Rows are first shuffled on the partition columns into the session's shuffle
    parallelism, so the partition values are written by many tasks at once. The rows of a
    value land in one file, or in several tasks' files beyond ``rows_per_task`` rows.
    """
    _remember(df, table)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, share = _shares(df, by, rows_per_task)
    dealt.repartition(n, *by, share).select(*df.columns).write.mode("append").format("parquet").partitionBy(*by).saveAsTable(table)


def bucketed_overwrite(df: DataFrame, table: str, by: str = "client_id", n: int = 4, rows_per_task: int = 5_000_000) -> None:
    """Replaces ``table`` with ``df`` hash-bucketed into ``n`` buckets on ``by``.

    A bucket is one file, or several written by different tasks beyond ``rows_per_task``
    rows. Later aggregates and joins on ``by`` read the table through the catalog and need
    no shuffle. Only a table this process created can be replaced; replacing any other
    existing table is refused, since its files would be deleted.
    """
    if df.sparkSession.catalog.tableExists(table) and table not in _created_here:
        raise ValueError(f"{table} exists and was not created here; drop it explicitly to replace it")
    _remember(df, table)
    dealt, share = _shares(df.withColumn("_bucket", F.pmod(F.hash(by), F.lit(n))), ["_bucket"], rows_per_task)
    tasks = max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt.repartition(tasks, "_bucket", share).select(*df.columns).write.mode("overwrite").format("parquet").bucketBy(n, by).sortBy(by).saveAsTable(table)


def load_report(spark: SparkSession, tables: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Rows per table and partition, read back from the catalog.

    ``tables`` lists ``(table, partition_column)``; the column is None for a flat table,
    whose ``partition`` is NULL. A NULL partition value shows as ``column=`` followed by
    the default partition name.
    """
    parts = []
    for table, column in tables:
        name = label_of(table)
        df = spark.table(table)
        if column is None:
            part = F.lit(None).cast("string")
            counted = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), part.alias("partition"), "n_rows"
            )
        else:
            value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
            counted = (
                df.groupBy(F.concat(F.lit(f"{column}="), value).alias("partition"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("table_name"), "partition", "n_rows")
            )
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_of(table: str) -> str:
    """The table name without its database."""
    return table.split(".")[-1].strip("`")

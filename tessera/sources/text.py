"""Plain text files: line scans, guarded writes and a file inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row ``line`` per line of the files at ``path`` (a missing path is an error).

    By default a line ends at LF, CR or CRLF; ``line_sep='\\n'`` ends lines at LF only,
    so a carriage return stays part of its line.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.text(paths).select(F.col("value").alias("line"))


def text_sink(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one line per row at ``path``; fails if the path exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def text_sink_if_absent(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one line per row at ``path`` only when the path does not exist, creating
    missing parent folders. An existing path and its data are left untouched."""
    lines.select(F.col(column).alias("value")).write.mode("ignore").text(path)


def file_inventory(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Profile of every non-empty file under ``path``: its full path, size in bytes,
    number of LF-terminated lines and number of read splits.

    One distributed scan: each line carries its file's metadata, and the per-file
    aggregate counts lines and distinct split offsets.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    return lines.groupBy("file_path").agg(
        F.max("file_size").alias("file_size"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("block_start").alias("n_splits"),
    ).select(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("file_size").cast("bigint"),
        "n_lines",
        F.col("n_splits").cast("bigint"),
    )

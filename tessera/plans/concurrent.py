"""Submitting independent Spark jobs together.

A job that stores several outputs derived from the same inputs submits their writes from
separate threads: Spark schedules the jobs side by side, so small outputs do not leave the
cluster idle while each waits for the previous one. A failure in any output is raised.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


def run_all(actions: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Runs every action, up to ``max_parallel`` at once; returns their results by name."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(actions)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}


def stored_row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """``(output_name, n_rows)`` of stored outputs, read back."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output_name"), "n_rows") for name, df in outputs.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def output_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(output_name, n_rows)``: the number of lines each written text output holds."""
    return stored_row_counts({name: spark.read.text(path) for name, path in paths.items()})

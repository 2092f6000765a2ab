"""Session helpers: where jobs may write intermediate data.

Every job that must materialise data (catalog tables, stream checkpoints, lineage cuts)
writes under the shared folder named by ``spark.checkpoint.dir``. On a cluster that folder
is shared storage visible to every executor, so a lost executor never takes written data
with it. Each run takes a fresh, uniquely named subfolder and never reuses or removes
anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from the session's settings."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single machine with no shared folder configured: next to its own tables.
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate")
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage "
            "(for example --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints)"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, named after ``label``."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def fresh_name(label: str) -> str:
    """A new catalog identifier (database or table name) starting with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage", compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the shared folder and read
    back, with its lineage cut.

    Later jobs read the stored rows (with column pruning) instead of recomputing them, a
    lost executor does not lose them, and a computation with non-deterministic parts
    (such as generated ids) is fixed once for every reader.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Publishing and consuming string key/value records with Spark's own streams.

Records go to Kafka through Spark's connector, or to a folder of Parquet files that another
stream reads. Progress is kept in the checkpoints of the two queries, so each resumes where
it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import materialize

RECORD_SCHEMA = "key string, value string, partition int, offset bigint"
#: ``monotonically_increasing_id`` holds the row's number in its task in so many bits.
ROW_BITS = 33


def _as_records(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a batch was stored at ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Writes ``df`` to ``folder`` unless an earlier attempt of the same batch did.

    Each attempt writes to a hidden folder of its own, which readers skip, and then gets its
    real name in one step. So an attempt that was stopped halfway leaves nothing that counts,
    and nothing has to be removed. (On an object store, where folders can't be renamed in one
    step, use a committer that can.)
    A batch that is already there still runs through the ``noop`` sink, so every partition
    is processed and the stream's state stores commit the batch as usual."""
    spark = df.sparkSession
    if committed(spark, folder):
        df.write.format("noop").mode("overwrite").save()
        return
    parent, _, name = folder.rpartition("/")
    attempt = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, folder))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise RuntimeError(f"{attempt} could not be renamed to {folder}")


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Starts ``stream`` with ``write(batch, batch_id)`` for every micro-batch."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def publish_to_kafka(df: DataFrame, options: dict[str, str], key: str | Column = "key", value: str | Column = "value") -> None:
    """Sends rows as records with full acknowledgement to the topic named in ``options``."""
    _as_records(df, key, value).write.format("kafka").option("kafka.acks", "all").options(**options).save()


def publish_stream(
    stream: DataFrame,
    channel: str,
    checkpoint: str,
    key: str | Column = "key",
    value: str | Column = "value",
    partitions: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends a stream's rows to the folder ``channel``, which only this query writes.

    ``partition`` is a hash of the key, or of the value where the key is null; ``offset`` counts
    all rows of the channel, from 0. Rows are numbered by task and stored first; the sizes of
    the tasks then give each its first offset, without a shuffle.
    """
    partition = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")

    root = channel.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(batch.select("key", "value", partition.alias("partition"), F.monotonically_increasing_id().alias("_id")), "numbered")
        task = F.shiftright("_id", ROW_BITS)
        sizes = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_size"))
        # One row for each task.
        firsts = sizes.select("_task", (F.sum("_size").over(Window.orderBy("_task")) - F.col("_size")).alias("_first"))
        begin = spark.read.schema("next long").parquet(f"{root}/_next/batch-{batch_id - 1:012d}").first().next if batch_id else 0
        # Stored before the rows: a batch that is run again holds the same number of them.
        write_batch_once(rows.agg((F.count("*") + begin).alias("next")), f"{root}/_next/batch-{batch_id:012d}")
        offset = F.lit(begin) + F.col("_first") + F.col("_id") - F.shiftleft(task, ROW_BITS)
        placed = rows.join(F.broadcast(firsts), task == F.col("_task")).select("key", "value", "partition", offset.alias("offset"))
        write_batch_once(placed, f"{root}/batch-{batch_id:012d}")

    return run_batches(_as_records(stream, key, value), write, checkpoint, available_now)


def consume_records(
    spark: SparkSession,
    channel: str | None = None,
    format: str = "files",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``(key, value, partition, offset)`` records.

    Progress is committed in the checkpoint of the query that runs the stream. For Kafka
    the subscription and starting offsets come from ``options``.
    """
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select(
            F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset"
        )
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(channel)


def write_updates(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Runs an update-mode stream, storing each batch's changed rows under ``folder`` in
    a sub-folder named by batch id; a batch replayed after a restart finds its sub-folder
    committed and is not stored again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), f"{folder.rstrip('/')}/batch={batch_id:012d}")

    return run_batches(stream, write, checkpoint, available_now, mode="update")


def latest_updates(spark: SparkSession, folder: str, key: str = "key") -> DataFrame:
    """The last stored update of each key."""
    updates = spark.read.option("recursiveFileLookup", True).parquet(folder)
    cols = [c for c in updates.columns if c not in (key, "_batch")]
    newest = F.max_by(F.struct(*cols), F.col("_batch")).alias("_row")
    return updates.groupBy(key).agg(newest).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])

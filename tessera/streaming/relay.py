"""Carrying lines from files through a record stream into files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.channel import consume_records, publish_stream


def stream_file_relay(
    spark: SparkSession,
    in_dir: str,
    channel: str,
    out_dir: str,
    checkpoint_root: str,
    partitions: int = 4,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two checkpointed streams: text files appearing under ``in_dir`` are published line
    by line (lines end at LF) as records to ``channel``, and the records of ``channel``
    are written as lines of text files under ``out_dir``.

    Each stream commits its progress in its own checkpoint under ``checkpoint_root``, so
    after a stop both resume without losing or repeating lines. With ``available_now``
    both run until caught up and are returned finished; otherwise they keep running.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(in_dir)
        .select(F.lit(None).cast("string").alias("key"), "value")
    )
    inbound = publish_stream(lines, channel, f"{checkpoint_root}/publish", partitions=partitions, available_now=available_now)
    if available_now:
        inbound.awaitTermination()
    writer = (
        consume_records(spark, channel)
        .select("value")
        .writeStream.format("text")
        .option("path", out_dir)
        .option("checkpointLocation", f"{checkpoint_root}/deliver")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    outbound = writer.start()
    if available_now:
        outbound.awaitTermination()
    return [inbound, outbound]

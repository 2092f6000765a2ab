"""Record streams: reading records, removing redelivered ones, word records and counts.

A record has a string ``key`` and ``value`` and its position ``(topic, partition,
offset)``. Streams run as checkpointed micro-batches; every stateful step keeps its state
in the checkpoint, so a stopped query resumes where it left off without losing or
recounting records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.tokenize import lower_ascii_words, lower_space_words
from tessera.streaming.channel import run_batches, write_batch_once

RECORD_POSITION = ["topic", "partition", "offset"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet files at ``path`` (a folder, or one file),
    picking up files added later. The schema is taken from the data once, up front."""
    single_file = _is_file(spark, path)
    probe = spark.read if single_file else spark.read.option("recursiveFileLookup", True)
    schema = probe.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", True).parquet(path)


#: Consecutive offsets of a partition that are remembered together.
OFFSETS_TOGETHER = 1 << 20


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``starts`` to ``ends`` (inclusive, in order, apart) with ``offsets`` added."""
    order = np.argsort(firsts := np.concatenate([starts, offsets]), kind="stable")
    firsts, lasts = firsts[order], np.maximum.accumulate(np.concatenate([ends, offsets])[order])
    new = np.concatenate([[True], firsts[1:] > lasts[:-1] + 1])
    return firsts[new], lasts[np.append(new[1:], True)]


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        rows = rows.drop(columns="_part")
        if rows["offset"].isna().any():
            # Without an offset there is nothing to tell a second delivery by.
            yield rows
            continue
        offsets = rows["offset"].to_numpy(np.int64)
        at = np.searchsorted(starts, offsets, "right") - 1
        seen = (at >= 0) & (offsets <= ends[at]) if len(starts) else np.zeros(len(rows), bool)
        fresh = ~seen & ~rows["offset"].duplicated().to_numpy()
        if fresh.any():
            starts, ends = add_offsets(starts, ends, offsets[fresh])
            yield rows[fresh]
    state.update((starts.tolist(), ends.tolist()))


def dedupe_records(records: DataFrame) -> DataFrame:
    """Drops a record delivered again at the same ``(topic, partition, offset)``, however
    late. A stream remembers the ranges of offsets that it has seen: one range for each million
    of gapless offsets, not one entry for each record."""
    if not records.isStreaming:
        return records.dropDuplicates(RECORD_POSITION)
    parts = records.withColumn("_part", F.floor(F.col("offset") / OFFSETS_TOGETHER))
    return parts.groupBy("topic", "partition", "_part").applyInPandasWithState(
        _first_deliveries, records.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )


def text_line_values(records: DataFrame, topic: str = "text-lines") -> DataFrame:
    """The non-NULL values of the records of ``topic``."""
    return records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()).select("value")


def stream_words(lines: DataFrame) -> DataFrame:
    """One word record per word of each line: split on ASCII whitespace, lower-cased,
    ``key`` the word and ``value`` ``'1'``. Stateless, so it runs in append mode."""
    return lines.select(F.explode(lower_space_words(F.col("value"))).alias("key")).select(
        "key", F.lit("1").alias("value")
    )


def stream_word_count(lines: DataFrame) -> DataFrame:
    """Running count per word of the line values, lower-cased and split on anything but
    ASCII letters, digits and ``_``. As a stream it runs in update mode: each batch
    emits the words whose count changed, ``value`` being the count as text."""
    words = lines.select(F.explode(lower_ascii_words(F.col("value"))).alias("key"))
    return words.groupBy("key").agg(F.count(F.lit(1)).alias("n")).select(
        "key", F.col("n").cast("string").alias("value")
    )


def words_by_hour(records: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Running count ``n`` per ``slot``: the day, hour and word of the lines of ``topic``, by
    the time written in the record. As a stream it runs in update mode, and a late record
    changes its own hour."""
    lines = records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    hour = F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour")
    words = lines.select(*hour, F.explode(lower_space_words(F.col("value"))).alias("word"))
    return words.groupBy(F.struct("day", "hour", "word").alias("slot")).agg(F.count(F.lit(1)).alias("n"))


def top_words_by_hour(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each hour of ``words_by_hour``."""
    counts = counts.select("slot.*", "n")
    place = F.row_number().over(Window.partitionBy("day", "hour").orderBy(F.desc("n"), "word"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("day", "hour", "rank", "word", "n")


def word_event_words(records: DataFrame, topic: str = "word-events") -> DataFrame:
    """``(word, partition, offset)`` of the records of ``topic``: the word is the key,
    else the value, lower-cased; records with neither are skipped."""
    word = F.lower(F.coalesce(F.col("key"), F.col("value")))
    return (
        records.where(F.col("topic") == F.lit(topic))
        .select(word.alias("word"), "partition", "offset")
        .where(F.col("word").isNotNull())
    )


RUNNING_COUNT_SCHEMA = "word string, n bigint, partition int, offset bigint"


#: Totals of so many batches are merged into one table.
MERGE_EVERY = 50


def _totals_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """``(word, total)`` after the batches before ``batch_id``: the last merged totals, and the
    changes since. Totals only grow, so a word's greatest one is its last."""
    merged = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY if batch_id else 0
    paths = [f"{folder}/totals/merged-{merged:012d}"] if merged else []
    paths += [f"{folder}/totals/batch-{k:012d}" for k in range(merged, batch_id)]
    if not paths:
        return spark.createDataFrame([], "word string, total bigint")
    changes = spark.read.schema("word string, total bigint").parquet(*paths)
    return changes.groupBy("word").agg(F.max("total").alias("total"))


def write_running_counts(words: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """For every word record, the number of records of that word so far, under
    ``folder/counts``: in ``(partition, offset)`` order within each batch, continuing from
    the totals of earlier batches. Of these, each batch stores those of its own words, under
    ``folder/totals``; every ``MERGE_EVERY`` batches they are merged.

    Each batch is counted as ``running_count_batch`` counts a table, so no task holds all
    records of a frequent word. A replayed batch is stored once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            earlier = _totals_before(spark, folder, batch_id)
            if batch_id and batch_id % MERGE_EVERY == 0:
                write_batch_once(earlier, f"{folder}/totals/merged-{batch_id:012d}")
            counts = running_count_batch(batch).join(earlier, "word", "left")
            counts = counts.select("word", (F.col("n") + F.coalesce("total", F.lit(0))).alias("n"), "partition", "offset")
            write_batch_once(counts, f"{folder}/counts/batch-{batch_id:012d}")
            own = batch.groupBy("word").agg(F.count("*").alias("n")).join(earlier, "word", "left")
            write_batch_once(own.select("word", (F.col("n") + F.coalesce("total", F.lit(0))).alias("total")), f"{folder}/totals/batch-{batch_id:012d}")
        finally:
            batch.unpersist()

    return run_batches(words, write, checkpoint, available_now)


def running_count_batch(words: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """The running count of every word over a whole table, in ``(partition, offset)`` order.

    Rather than ranking each word's records in one window (one task would hold every
    record of a frequent word), records are cut into chunks of ``chunk`` consecutive
    offsets of a partition. Per word, the counts of earlier chunks are summed from a
    small per-(word, chunk) aggregate, and the record's rank within its own chunk is
    added, so no task holds more than one chunk of a word.
    """
    w = words.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    sizes = w.groupBy("word", "partition", "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("word").orderBy("partition", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("word", "partition", "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("word", "partition", "_chunk").orderBy("offset")
    return (
        w.withColumn("_rank", F.row_number().over(within))
        .join(offsets, ["word", "partition", "_chunk"])
        .select("word", (F.col("_before") + F.col("_rank")).cast("bigint").alias("n"), "partition", "offset")
    )

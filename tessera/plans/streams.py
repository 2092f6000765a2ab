"""Stream jobs over ``topic_records``, read as a stream of records.

Each job runs its streaming query until it has caught up with the table
(``availableNow``), with its checkpoint under the session's shared folder, and returns
what the query stored. ``max_files_per_trigger`` bounds the files read per micro-batch.
The ``*_SQL`` constants state the final results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.tables import table_path
from tessera.streaming import channel as ch
from tessera.streaming import records as rec

_DISTINCT_RECORDS = 'SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records'

WORD_EVENT_PRODUCER_SQL = rf"""
SELECT lower(w) AS key, '1' AS value FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS w
  FROM ({_DISTINCT_RECORDS}) WHERE topic = 'text-lines' AND value IS NOT NULL)
WHERE w <> ''"""

STREAM_WORD_COUNT_SQL = f"""
SELECT w AS key, CAST(COUNT(*) AS VARCHAR) AS value FROM (
  SELECT unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS w
  FROM ({_DISTINCT_RECORDS}) WHERE topic = 'text-lines' AND value IS NOT NULL)
WHERE w <> '' GROUP BY w"""

STREAM_RUNNING_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY "partition", "offset") AS n, "partition", "offset"
FROM (SELECT lower(coalesce(key, value)) AS word, "partition", "offset"
      FROM ({_DISTINCT_RECORDS}) WHERE topic = 'word-events')
WHERE word IS NOT NULL"""

STREAM_HOURLY_TOP_WORDS_SQL = rf"""
SELECT day, hour, row_number() OVER w AS rank, word, n FROM (
  SELECT CAST(event_time AS DATE) AS day, hour(event_time) AS hour, lower(word) AS word, COUNT(*) AS n FROM (
    SELECT event_time, unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word
    FROM (SELECT DISTINCT * FROM topic_records) WHERE topic = 'text-lines' AND value IS NOT NULL)
  WHERE word <> '' GROUP BY ALL)
WINDOW w AS (PARTITION BY day, hour ORDER BY n DESC, word) QUALIFY row_number() OVER w <= 10"""

# The records the channel must carry; partitions and offsets are assigned on publishing.
PUBLISHED_RECORDS_SQL = f"SELECT key, value FROM ({_DISTINCT_RECORDS})"


def _records(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The records of ``topic`` as a stream, redeliveries removed. The topic filter runs
    before de-duplication (a redelivered record is an identical row), so the
    de-duplication state holds only this topic's records."""
    stream = rec.read_parquet_stream(spark, table_path(data_dir, "topic_records"), max_files_per_trigger)
    return rec.dedupe_records(stream.where(F.col("topic") == F.lit(topic)))


def _store(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Writes what ``stream`` holds by now as Parquet at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def word_event_producer(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Publishes one word record per word of the text-line records; returns the
    published records."""
    root = fresh_path(spark, "word_events")
    words = rec.stream_words(rec.text_line_values(_records(spark, data_dir, "text-lines", max_files_per_trigger)))
    _store(words, f"{root}/words", f"{root}/checkpoint")
    return spark.read.schema("key string, value string").parquet(f"{root}/words")


def stream_word_count(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stateful word count over the text-line records; returns each word's last
    emitted count."""
    root = fresh_path(spark, "word_count_stream")
    counts = rec.stream_word_count(rec.text_line_values(_records(spark, data_dir, "text-lines", max_files_per_trigger)))
    ch.write_updates(counts, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return ch.latest_updates(spark, f"{root}/updates", "key")


def stream_hourly_top_words(
    spark: SparkSession, data_dir: str, k: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ``k`` most frequent words of each hour, late lines included."""
    root = fresh_path(spark, "hourly_words")
    counts = rec.words_by_hour(_records(spark, data_dir, "text-lines", max_files_per_trigger))
    ch.write_updates(counts, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return rec.top_words_by_hour(ch.latest_updates(spark, f"{root}/updates", "slot"), k)


def stream_running_count(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per word, the running count emitted for every word-event record."""
    root = fresh_path(spark, "running_count")
    words = rec.word_event_words(_records(spark, data_dir, "word-events", max_files_per_trigger))
    rec.write_running_counts(words, root, f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(rec.RUNNING_COUNT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root}/counts")


def event_publish_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes each distinct record's key and value to a new channel, then consumes
    the channel with committed progress; returns what was consumed, with the partition
    and offset the channel assigned."""
    root = fresh_path(spark, "events")
    records = rec.dedupe_records(rec.read_parquet_stream(spark, table_path(data_dir, "topic_records")))
    ch.publish_stream(records, f"{root}/channel", f"{root}/publish").awaitTermination()
    _store(ch.consume_records(spark, f"{root}/channel"), f"{root}/consumed", f"{root}/consume")
    return spark.read.schema(ch.RECORD_SCHEMA).parquet(f"{root}/consumed")


def running_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-word running count over the whole record table at once, in (partition,
    offset) order: the batch backfill of ``stream_running_count``."""
    records = rec.dedupe_records(spark.read.parquet(table_path(data_dir, "topic_records")))
    return rec.running_count_batch(rec.word_event_words(records))

import pytest
from pyspark.sql import functions as F

from tessera.plans import streams as plans
from tessera.streaming import channel as ch
from tessera.streaming import records as rec


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    d = f"{data_root}/{folder}"
    assert_matches_sql(plans.word_event_producer(spark, d), d, plans.WORD_EVENT_PRODUCER_SQL)
    assert_matches_sql(plans.stream_word_count(spark, d), d, plans.STREAM_WORD_COUNT_SQL)
    assert_matches_sql(plans.stream_running_count(spark, d), d, plans.STREAM_RUNNING_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_consume_assigns_unique_offsets(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    d = f"{data_root}/{folder}"
    got = plans.event_publish_consume(spark, d)
    assert_matches_sql(got.select("key", "value"), d, plans.PUBLISHED_RECORDS_SQL)
    assert got.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert got.where(F.col("partition").isNull() | F.col("offset").isNull()).count() == 0


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, key string, value string, event_time timestamp_ntz"
    )


def test_restart_between_batches_equals_batch_form(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    # Made-up records: a redelivered record, NULL key and value, accents, a late record.
    first = [
        ("text-lines", 0, 0, None, "Été été ete", t),
        ("text-lines", 0, 1, None, "a b  a", t),
        ("text-lines", 0, 1, None, "a b  a", t),
        ("word-events", 1, 0, "Fecho", "1", t),
        ("word-events", 1, 1, None, "fecho", t),
        ("word-events", 1, 2, None, None, t),
    ]
    second = [
        ("text-lines", 0, 2, "k", "A", t - dt.timedelta(days=90)),
        ("word-events", 1, 3, "FECHO", "x", t),
        ("word-events", 1, 4, "other", None, t),
    ]
    src = f"{scratch}/records"
    _records(spark, first).write.parquet(f"{src}/part1")

    def run():
        records = rec.dedupe_records(rec.read_parquet_stream(spark, src))
        counts = rec.stream_word_count(rec.text_line_values(records))
        ch.write_updates(counts, f"{scratch}/updates", f"{scratch}/cp_counts").awaitTermination()
        rec.write_running_counts(rec.word_event_words(records), f"{scratch}/running", f"{scratch}/cp_running").awaitTermination()

    run()
    _records(spark, second).write.parquet(f"{src}/part2")
    run()
    counts = {r.key: r.value for r in ch.latest_updates(spark, f"{scratch}/updates").collect()}
    assert counts == {"t": "2", "ete": "1", "a": "3", "b": "1"}
    running = sorted((r.word, r.n, r.partition, r.offset) for r in spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/running/counts").collect())
    assert running == [("fecho", 1, 1, 0), ("fecho", 2, 1, 1), ("fecho", 3, 1, 3), ("other", 1, 1, 4)]
    batch = rec.running_count_batch(rec.word_event_words(rec.dedupe_records(_records(spark, first + second))), chunk=2)
    assert sorted(tuple(r) for r in batch.collect()) == running


def test_many_batches_lose_nothing(spark, sf01, scratch):
    """One file per partition and batch: most records are far behind the newest by then."""
    from tests.oracle import duckdb_rows, normalise

    records = spark.read.parquet(f"{sf01}/topic_records.parquet")
    for k in range(4):
        records.where(F.col("partition") == k).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_records.parquet")
    for job, sql in ((plans.word_event_producer, plans.WORD_EVENT_PRODUCER_SQL), (plans.stream_word_count, plans.STREAM_WORD_COUNT_SQL)):
        got = normalise([tuple(r) for r in job(spark, scratch, max_files_per_trigger=1).collect()])
        assert got == normalise(duckdb_rows(sf01, sql))
    got = plans.stream_running_count(spark, scratch, max_files_per_trigger=1).collect()
    want = duckdb_rows(sf01, plans.STREAM_RUNNING_COUNT_SQL)
    assert sorted((r.word, r.partition, r.offset) for r in got) == sorted((w, p, o) for w, _, p, o in want)
    # Each word is counted 1, 2, 3 and so on across the batches.
    assert sorted((r.word, r.n) for r in got) == sorted((w, n) for w, n, _, _ in want)


def test_channel_resumes_after_stop(spark, scratch):
    source, channel = f"{scratch}/source", f"{scratch}/channel"

    def carry(rows):
        spark.createDataFrame(rows, "key string, value string").write.mode("append").parquet(source)
        ch.publish_stream(rec.read_parquet_stream(spark, source), channel, f"{scratch}/publish").awaitTermination()
        (
            ch.consume_records(spark, channel).writeStream.format("parquet")
            .option("path", f"{scratch}/consumed").option("checkpointLocation", f"{scratch}/cp")
            .trigger(availableNow=True).start().awaitTermination()
        )

    carry([("a", "1"), (None, "2"), ("a", "3")])
    carry([("b", "4"), ("a", "5")])
    got = spark.read.parquet(f"{scratch}/consumed").collect()
    assert sorted(r.value for r in got) == ["1", "2", "3", "4", "5"]
    assert len({r.offset for r in got}) == 5
    # The second batch's offsets follow the first's.
    assert max(r.offset for r in got if r.value in "123") < min(r.offset for r in got if r.value in "45")
    assert len({r.partition for r in got if r.key == "a"}) == 1


def test_running_count_batch_matches_sql(spark, sf01, odd):
    from tests.oracle import assert_matches_sql

    assert_matches_sql(plans.running_count_batch(spark, odd), odd, plans.STREAM_RUNNING_COUNT_SQL)

    from tessera.sources.tables import read_table

    records = rec.dedupe_records(read_table(spark, sf01, "topic_records"))
    assert_matches_sql(rec.running_count_batch(rec.word_event_words(records), chunk=16), sf01, plans.STREAM_RUNNING_COUNT_SQL)


def test_replayed_batch_is_stored_once(spark, scratch):
    import os

    src = f"{scratch}/lines"
    spark.createDataFrame([("k1", "a"), (None, "b"), ("k2", "c")], "key string, value string").write.parquet(f"{src}/p1")
    channel, checkpoint = f"{scratch}/channel", f"{scratch}/cp"

    def publish():
        ch.publish_stream(rec.read_parquet_stream(spark, src), channel, checkpoint).awaitTermination()

    publish()
    def forget_commit(cp):
        # Simulate a stop after the batch was written but before its commit was recorded.
        for name in ("0", ".0.crc"):
            if os.path.exists(f"{cp}/commits/{name}"):
                os.remove(f"{cp}/commits/{name}")

    forget_commit(checkpoint)
    publish()
    stored = spark.read.schema(ch.RECORD_SCHEMA).option("recursiveFileLookup", True).parquet(channel)
    assert sorted(r.value for r in stored.collect()) == ["a", "b", "c"]

    updates = f"{scratch}/updates"
    counts = rec.stream_word_count(rec.read_parquet_stream(spark, src).select("value"))
    ch.write_updates(counts, updates, f"{scratch}/cp2").awaitTermination()
    forget_commit(f"{scratch}/cp2")
    ch.write_updates(counts, updates, f"{scratch}/cp2").awaitTermination()
    assert sorted((r.key, r.value) for r in ch.latest_updates(spark, updates).collect()) == [("a", "1"), ("b", "1"), ("c", "1")]
    assert spark.read.parquet(updates).count() == 3


def test_offset_ranges(spark):
    import random

    import numpy as np

    rng = random.Random(1)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(200):
        new = [o for o in {rng.randint(0, 400) for _ in range(rng.randint(1, 9))} if o not in seen]
        if new:
            starts, ends = rec.add_offsets(starts, ends, np.array(new))
            seen.update(new)
        assert {o for a, b in zip(starts, ends) for o in range(a, b + 1)} == seen
        assert all(a > b + 1 for a, b in zip(starts[1:], ends[:-1]))


def test_state_of_gapless_offsets_stays_small(spark, scratch):
    rows = spark.range(5000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "string(id) AS key")
    src = f"{scratch}/records"
    for part in (rows.where("offset % 3 = 0"), rows.where("offset % 3 > 0"), rows):
        part.write.mode("append").parquet(src)
        query = ch.run_batches(rec.dedupe_records(rec.read_parquet_stream(spark, src)), lambda b, k: ch.write_batch_once(b, f"{scratch}/out/batch-{k}"), f"{scratch}/cp")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    out = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/out")
    assert (out.count(), out.select("offset").distinct().count()) == (5000, 5000)


def test_a_batch_stores_totals_of_its_own_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(rec, "MERGE_EVERY", 2)
    src, given = f"{scratch}/words", [["a", "b", "a"], ["a"], ["c"], ["b", "b"], ["a", "d"], ["a"]]
    seen = {}
    for k, words in enumerate(given):
        spark.createDataFrame([(w, 0, 10 * k + i) for i, w in enumerate(words)], "word string, partition int, offset long").write.mode("append").parquet(src)
        # Started anew for every batch.
        rec.write_running_counts(rec.read_parquet_stream(spark, src), f"{scratch}/run", f"{scratch}/cp").awaitTermination()
        for w in words:
            seen[w] = seen.get(w, 0) + 1
        totals = {r.word: r.total for r in spark.read.parquet(f"{scratch}/run/totals/batch-{k:012d}").collect()}
        assert totals == {w: seen[w] for w in words}
    counts = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/run/counts").collect()
    assert sorted((r.word, r.n) for r in counts) == sorted((w, n + 1) for w, total in seen.items() for n in range(total))


def test_offsets_go_on_without_gaps(spark, scratch):
    source, channel = f"{scratch}/source", f"{scratch}/channel"
    for size in (70, 1, 9):
        spark.range(size).selectExpr("string(id) AS key", "'v' AS value").repartition(7).write.mode("append").parquet(source)
        ch.publish_stream(rec.read_parquet_stream(spark, source), channel, f"{scratch}/publish").awaitTermination()
    got = spark.read.option("recursiveFileLookup", True).parquet(channel).collect()
    assert sorted(r.offset for r in got) == list(range(80))


def test_a_stopped_attempt_does_not_count(spark, scratch):
    rows = spark.createDataFrame([("a", 1)], "key string, n int")
    # What an attempt leaves that was stopped before it got its name.
    rows.write.parquet(f"{scratch}/out/_attempt-batch-0-stopped")
    for _ in range(2):
        ch.write_batch_once(rows, f"{scratch}/out/batch-0")
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/out").count() == 1

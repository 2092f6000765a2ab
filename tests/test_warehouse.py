import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.bookings import typed_reservations
from tessera.plans import bookings as plans
from tessera.sources.tables import read_table


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_load_report_and_round_trip(spark, odd):
    db, report = plans.load_warehouse(spark, odd)
    rows = {(r.table_name, r.partition): r.n_rows for r in report.collect()}
    guests = read_table(spark, odd, "guests")
    hotels = read_table(spark, odd, "hotels")
    raw = read_table(spark, odd, "reservations")
    n_res = raw.count()
    assert rows[("guests", None)] == guests.count()
    assert rows[("reservations", None)] == n_res
    assert rows[("reservations_bucketed", None)] == n_res
    assert sum(v for (t, _), v in rows.items() if t == "reservations_by_start") == n_res
    assert sum(v for (t, _), v in rows.items() if t == "hotels") == hotels.count()
    # Partition values are kept exactly, NULL included.
    cities = {p for (t, p) in rows if t == "hotels"}
    want = {
        "city=" + (r.city if r.city is not None else "__HIVE_DEFAULT_PARTITION__")
        for r in hotels.select("city").distinct().collect()
    }
    assert cities == want
    # The catalog lists the same partitions (it escapes special characters in names).
    from urllib.parse import unquote

    from tessera.sources import warehouse

    listed = {unquote(p) for p in warehouse.catalog_partitions(spark, f"{db}.reservations_by_start")}
    assert listed == {p for (t, p) in rows if t == "reservations_by_start"}
    # Every table reads back as the multiset loaded.
    typed = typed_reservations(raw)
    assert _multiset(spark.table(f"{db}.guests")) == _multiset(guests)
    assert _multiset(spark.table(f"{db}.hotels").select(*hotels.columns)) == _multiset(hotels)
    assert _multiset(spark.table(f"{db}.reservations")) == _multiset(typed)
    assert _multiset(spark.table(f"{db}.reservations_by_start").select(*typed.columns)) == _multiset(typed)
    assert _multiset(spark.table(f"{db}.reservations_bucketed").select(*typed.columns)) == _multiset(typed)


def test_partition_filter_prunes(spark, odd):
    db, _ = plans.load_warehouse(spark, odd)
    q = spark.table(f"{db}.reservations_by_start").where(F.col("start_date") == F.lit("2024-03-01").cast("date"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan
    paris = spark.table(f"{db}.hotels").where(F.col("city") == "Paris")
    plan = re.sub(r"#\d+L?", "", paris._jdf.queryExecution().executedPlan().toString())
    assert "PartitionFilters: [isnotnull(city), (city = Paris)]" in plan
    want = read_table(spark, odd, "hotels").where(F.col("city") == "Paris").count()
    assert paris.count() == want
    # Only the Paris folder is read.
    files = {f.split("/")[-2] for f in paris.inputFiles()}
    assert files == {"city=Paris"}


def test_bucketed_counts_need_no_shuffle_before_sort(spark, sf01):
    from tests.oracle import assert_matches_sql

    df = plans.bucketed_client_counts(spark, sf01)
    assert_matches_sql(df, sf01, plans.BUCKETED_CLIENT_COUNTS_SQL, ordered=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The aggregate runs within buckets: the only shuffle is the final sort's.
    assert "hashpartitioning" not in plan and "rangepartitioning" in plan


def test_load_delimited_appends(spark, scratch):
    from tessera.sources import warehouse

    # A made-up guest file with a header line.
    with open(f"{scratch}/guests.csv", "w") as f:
        f.write("client_id,client_name,email,phone\n1,Ann ,a@x,0612\n2,Bob,,\n")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS loadtest LOCATION '{scratch}/db'")
    schema = "client_id bigint, client_name string, email string, phone string"
    warehouse.load_delimited(spark, f"{scratch}/guests.csv", "loadtest.guests", schema, header=True)
    warehouse.load_delimited(spark, f"{scratch}/guests.csv", "loadtest.guests", schema, header=True)
    rows = sorted(tuple(r) for r in spark.table("loadtest.guests").collect())
    assert rows == [(1, "Ann ", "a@x", "0612")] * 2 + [(2, "Bob", "", "")] * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report_matches_sql(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    d = f"{data_root}/{folder}"
    assert_matches_sql(plans.booking_warehouse_load(spark, d), d, plans.BOOKING_WAREHOUSE_LOAD_SQL)


def test_bucketed_overwrite_replaces_only_its_own_tables(spark, scratch):
    from tessera.sources import warehouse

    spark.sql(f"CREATE DATABASE IF NOT EXISTS buckettest LOCATION '{scratch}/db'")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "client_id bigint, v string")
    warehouse.bucketed_overwrite(df, "buckettest.mine", "client_id", 2)
    warehouse.bucketed_overwrite(df.limit(1), "buckettest.mine", "client_id", 2)
    assert spark.table("buckettest.mine").count() == 1
    spark.sql("CREATE TABLE buckettest.other (client_id bigint, v string) USING parquet")
    with pytest.raises(ValueError):
        warehouse.bucketed_overwrite(df, "buckettest.other", "client_id", 2)


def test_large_values_are_written_by_several_tasks(spark, scratch):
    from pyspark.sql import functions as F

    from tessera.session import fresh_name
    from tessera.sources import warehouse

    db = fresh_name("spread")
    warehouse.create_database(spark, db, f"{scratch}/db")
    rows = spark.range(400).select(F.lit(None).cast("long").alias("client_id"), F.lit("2024-01-01").alias("day"), "id")
    warehouse.partitioned_insert(rows, f"{db}.by_day", ["day"], rows_per_task=100)
    warehouse.bucketed_overwrite(rows, f"{db}.by_client", rows_per_task=100)
    for table in ("by_day", "by_client"):
        stored = spark.table(f"{db}.{table}")
        assert stored.count() == 400 and len(stored.inputFiles()) > 1
    counted = spark.table(f"{db}.by_client").groupBy("client_id").count()
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_longer_than_the_key_are_whole(spark):
    from tessera.operators.cells import number_rows

    keys = [r[0] for r in number_rows(spark.range(12), ["id"], width=1).select("row_key").collect()]
    assert sorted(keys, key=int) == [str(k) for k in range(1, 13)]


def test_one_file_for_each_partition_value(spark, sf01):
    db, _ = plans.load_warehouse(spark, sf01)
    for table, column in (("hotels", "city"), ("reservations_by_start", "start_date")):
        values = spark.table(f"{db}.{table}").select(column).distinct().count()
        assert len(spark.table(f"{db}.{table}").inputFiles()) <= values + 1


def test_one_city_is_read_from_its_partition_alone(spark, scratch):
    def found_in(rows, city):
        folder = f"{scratch}/{len(rows)}"
        spark.createDataFrame(rows, "hotel_id long, hotel_name string, city string, stars int").write.parquet(f"{folder}/hotels.parquet")
        found = plans.hotels_partition_prune(spark, folder, city)
        plan = found._jdf.queryExecution().toString()
        assert "PartitionFilters: [isnotnull(city" in plan
        return sorted(map(tuple, found.collect()))

    # Made-up hotels: a city that looks like a number, other spellings, and none.
    rows = [(1, "A", "007", 3), (2, "B", "7", 4), (3, "C", " 007", None), (4, "D", None, 1), (5, "E", "007", None)]
    want = [(1, "A", "007", 3), (5, "E", "007", None)]
    assert found_in(rows, "007") == want
    assert found_in(rows + [(k, "Z", f"town {k}", 1) for k in range(10, 60)], "007") == want
    assert found_in(rows[:3], "nowhere") == []


def test_booking_reports_share_one_load(spark, odd, monkeypatch):
    loads, load = [], plans.load_warehouse
    monkeypatch.setattr(plans, "load_warehouse", lambda *a: loads.append(1) or load(*a))
    from tests.oracle import assert_matches_sql

    assert_matches_sql(plans.booking_report_run(spark, odd), odd, plans.BOOKING_REPORT_RUN_SQL)
    assert len(loads) == 1

"""Booking warehouse jobs: load the catalog tables and run the booking reports.

Each report reads ``guests``, ``hotels`` and ``reservations`` from a data folder. The
``*_SQL`` constants state the same reports in DuckDB SQL over those three tables; the test
suite runs both and compares the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bookings as ops
from tessera.plans.concurrent import run_all, stored_row_counts
from tessera.session import fresh_name, fresh_path, materialize
from tessera.sources import warehouse
from tessera.sources.tables import read_table

# DuckDB: trim spaces and tabs, as the Spark parsers do.
_T = "trim({c}, ' ' || chr(9))"


def _iso_date_sql(c: str) -> str:
    t = _T.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _decimal_sql(c: str) -> str:
    t = _T.format(c=c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL(10,2)) END"
    )


TYPED_RESERVATIONS_SQL = f"""
SELECT reservation_id, client_id, hotel_id,
       {_iso_date_sql('start_date')} AS start_date,
       {_iso_date_sql('end_date')} AS end_date,
       {_decimal_sql('total_price')} AS total_price
FROM reservations"""

LIST_GUESTS_SQL = "SELECT client_id, client_name, email, phone FROM guests"

HOTELS_IN_PARIS_SQL = "SELECT hotel_id, hotel_name, city, stars FROM hotels WHERE city = 'Paris'"

RESERVATION_DETAILS_SQL = f"""
WITH r AS ({TYPED_RESERVATIONS_SQL}), g AS (SELECT client_id, client_name FROM (SELECT DISTINCT * FROM guests))
SELECT r.reservation_id, r.client_id, g.client_name, r.hotel_id, h.hotel_name,
       r.start_date, r.end_date, r.total_price
FROM r JOIN g ON r.client_id = g.client_id JOIN hotels h ON r.hotel_id = h.hotel_id"""

RESERVATIONS_PER_CLIENT_SQL = """
WITH g AS (SELECT DISTINCT client_id, client_name FROM guests)
SELECT r.client_id, g.client_name, COUNT(*) AS n_reservations
FROM reservations r JOIN g ON r.client_id = g.client_id
GROUP BY r.client_id, g.client_name
ORDER BY n_reservations DESC, r.client_id"""


def clients_over_nights_sql(above: int = 2) -> str:
    return f"""
WITH r AS ({TYPED_RESERVATIONS_SQL}), g AS (SELECT DISTINCT client_id, client_name FROM guests)
SELECT r.client_id, g.client_name, CAST(SUM(r.end_date - r.start_date) AS BIGINT) AS total_nights
FROM r JOIN g ON r.client_id = g.client_id
GROUP BY r.client_id, g.client_name
HAVING SUM(r.end_date - r.start_date) > {above}"""


HOTELS_PER_CLIENT_SQL = """
WITH g AS (SELECT DISTINCT client_id, client_name FROM guests)
SELECT r.client_id, g.client_name,
       array_to_string(list_sort(list(DISTINCT h.hotel_name)), ',') AS hotels
FROM reservations r JOIN g ON r.client_id = g.client_id JOIN hotels h ON r.hotel_id = h.hotel_id
GROUP BY r.client_id, g.client_name"""


def repeat_hotel_names_sql(above: int = 1) -> str:
    return f"""
SELECT h.hotel_name, COUNT(*) AS n_reservations
FROM reservations r JOIN hotels h ON r.hotel_id = h.hotel_id
GROUP BY h.hotel_name HAVING COUNT(*) > {above}"""


HOTELS_WITHOUT_RESERVATIONS_SQL = """
SELECT hotel_name FROM hotels h
WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.hotel_id = h.hotel_id)"""


def clients_of_top_hotels_sql(above: int = 4) -> str:
    return f"""
SELECT DISTINCT client_id, client_name FROM guests
WHERE client_id IN (SELECT r.client_id FROM reservations r JOIN hotels h ON r.hotel_id = h.hotel_id
                    WHERE h.stars > {above})"""


REVENUE_BY_HOTEL_SQL = f"""
WITH r AS ({TYPED_RESERVATIONS_SQL})
SELECT h.hotel_id, h.hotel_name, CAST(SUM(r.total_price) AS DECIMAL(20,2)) AS revenue
FROM r JOIN hotels h ON r.hotel_id = h.hotel_id
GROUP BY h.hotel_id, h.hotel_name
ORDER BY revenue DESC NULLS LAST, h.hotel_id"""

REVENUE_BY_CITY_SQL = f"""
WITH r AS ({TYPED_RESERVATIONS_SQL})
SELECT h.city, CAST(SUM(r.total_price) AS DECIMAL(20,2)) AS revenue
FROM r JOIN hotels h ON r.hotel_id = h.hotel_id
GROUP BY h.city
ORDER BY revenue DESC NULLS LAST, h.city NULLS LAST"""

BOOKING_WAREHOUSE_LOAD_SQL = f"""
SELECT 'guests' AS table_name, CAST(NULL AS VARCHAR) AS partition, COUNT(*) AS n_rows FROM guests
UNION ALL
SELECT 'hotels', 'city=' || coalesce(city, '__HIVE_DEFAULT_PARTITION__'), COUNT(*) FROM hotels GROUP BY city
UNION ALL
SELECT 'reservations', NULL, COUNT(*) FROM reservations
UNION ALL
SELECT 'reservations_by_start', 'start_date=' || coalesce(CAST(start_date AS VARCHAR), '__HIVE_DEFAULT_PARTITION__'), COUNT(*)
FROM ({TYPED_RESERVATIONS_SQL}) GROUP BY start_date
UNION ALL
SELECT 'reservations_bucketed', NULL, COUNT(*) FROM reservations"""

BUCKETED_CLIENT_COUNTS_SQL = """
SELECT client_id, COUNT(*) AS n_reservations FROM reservations
GROUP BY client_id ORDER BY n_reservations DESC, client_id NULLS LAST"""


RESERVATION_INTAKE_RUN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({TYPED_RESERVATIONS_SQL}))
SELECT reservation_id, reason FROM (
  SELECT reservation_id, unnest([
    CASE WHEN start_date IS NULL THEN 'start_date' END, CASE WHEN end_date IS NULL THEN 'end_date' END,
    CASE WHEN total_price IS NULL THEN 'total_price' END, CASE WHEN end_date < start_date THEN 'period' END,
    CASE WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM guests) THEN 'client' END,
    CASE WHEN hotel_id NOT IN (SELECT hotel_id FROM hotels) THEN 'hotel' END]) AS reason FROM r)
WHERE reason IS NOT NULL"""

HOTEL_PEAK_NIGHTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({TYPED_RESERVATIONS_SQL}) WHERE end_date > start_date),
n AS (SELECT hotel_id, unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS night FROM r),
c AS (SELECT hotel_id, CAST(night AS DATE) AS night, COUNT(*) AS stays FROM n GROUP BY ALL),
p AS (SELECT hotel_id, CAST(SUM(stays) AS BIGINT) AS sold, MAX(stays) AS peak FROM c GROUP BY hotel_id)
SELECT h.hotel_id, h.hotel_name, coalesce(sold, 0), coalesce(peak, 0),
       (SELECT MIN(night) FROM c WHERE c.hotel_id = h.hotel_id AND stays = peak)
FROM hotels h LEFT JOIN p USING (hotel_id)"""

#: Every report of the analysis, by name.
REPORT_SQL = {
    "list_guests": LIST_GUESTS_SQL,
    "hotels_in_city": HOTELS_IN_PARIS_SQL,
    "reservation_details": RESERVATION_DETAILS_SQL,
    "reservations_per_client": RESERVATIONS_PER_CLIENT_SQL,
    "clients_over_nights": clients_over_nights_sql(),
    "hotels_per_client": HOTELS_PER_CLIENT_SQL,
    "repeat_hotel_names": repeat_hotel_names_sql(),
    "hotels_without_reservations": HOTELS_WITHOUT_RESERVATIONS_SQL,
    "clients_of_top_hotels": clients_of_top_hotels_sql(),
    "revenue_by_hotel": REVENUE_BY_HOTEL_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "bucketed_client_counts": BUCKETED_CLIENT_COUNTS_SQL,
}
BOOKING_REPORT_RUN_SQL = " UNION ALL ".join(f"SELECT '{name}' AS output_name, COUNT(*) AS n_rows FROM ({sql})" for name, sql in REPORT_SQL.items())


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def list_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking client with all columns."""
    return ops.list_guests(read_table(spark, data_dir, "guests"))


def hotels_in_city(spark: SparkSession, data_dir: str, city: str = "Paris") -> DataFrame:
    """Hotels whose city is exactly ``city``."""
    return ops.hotels_in_city(read_table(spark, data_dir, "hotels"), city)


def reservation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reservation with its client and hotel names."""
    r, g, h = _tables(spark, data_dir, "reservations", "guests", "hotels")
    return ops.reservation_details(r, g, h)


def reservations_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations per known client, most first."""
    r, g = _tables(spark, data_dir, "reservations", "guests")
    return ops.reservations_per_client(r, g)


def clients_over_nights(spark: SparkSession, data_dir: str, above: int = 2) -> DataFrame:
    """Clients staying more than ``above`` nights in total."""
    r, g = _tables(spark, data_dir, "reservations", "guests")
    return ops.clients_over_nights(r, g, above)


def hotels_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the sorted distinct names of the hotels booked."""
    r, g, h = _tables(spark, data_dir, "reservations", "guests", "hotels")
    return ops.hotels_per_client(r, g, h)


def repeat_hotel_names(spark: SparkSession, data_dir: str, above: int = 1) -> DataFrame:
    """Hotel names with more than ``above`` reservations."""
    r, h = _tables(spark, data_dir, "reservations", "hotels")
    return ops.repeat_hotel_names(r, h, above)


def hotels_without_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels no reservation points to."""
    h, r = _tables(spark, data_dir, "hotels", "reservations")
    return ops.hotels_without_reservations(h, r)


def clients_of_top_hotels(spark: SparkSession, data_dir: str, above: int = 4) -> DataFrame:
    """Distinct clients who booked a hotel with more than ``above`` stars."""
    g, r, h = _tables(spark, data_dir, "guests", "reservations", "hotels")
    return ops.clients_of_top_hotels(g, r, h, above)


def revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per hotel, highest first."""
    r, h = _tables(spark, data_dir, "reservations", "hotels")
    return ops.revenue_by_hotel(r, h)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per hotel city, highest first."""
    r, h = _tables(spark, data_dir, "reservations", "hotels")
    return ops.revenue_by_city(r, h)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    n_buckets: int = 4,
) -> tuple[str, DataFrame]:
    """Loads the booking tables into a new catalog database and reports what was loaded.

    Writes ``guests`` (flat), ``hotels`` (partitioned by city), ``reservations`` (flat,
    typed), ``reservations_by_start`` (partitioned by start date) and
    ``reservations_bucketed`` (``n_buckets`` buckets on ``client_id``). Returns the database
    name and one row per table and partition with its row count.
    """
    db = database or fresh_name("bookings")
    warehouse.create_database(spark, db, fresh_path(spark, db))
    guests, hotels, raw = _tables(spark, data_dir, "guests", "hotels", "reservations")
    run_all(
        {
            "guests": lambda: warehouse.load_table(guests, f"{db}.guests"),
            "hotels": lambda: warehouse.partitioned_insert(hotels, f"{db}.hotels", ["city"]),
            "reservations": lambda: warehouse.load_table(ops.typed_reservations(raw), f"{db}.reservations"),
        }
    )
    # The derived layouts read the typed rows back from the catalog instead of re-parsing
    # the staged text, which also cuts the lineage at a table on shared storage.
    typed_loaded = spark.table(f"{db}.reservations")
    run_all(
        {
            "by_start": lambda: warehouse.partitioned_insert(typed_loaded, f"{db}.reservations_by_start", ["start_date"]),
            "bucketed": lambda: warehouse.bucketed_overwrite(typed_loaded, f"{db}.reservations_bucketed", "client_id", n_buckets),
        }
    )
    report = warehouse.load_report(
        spark,
        [
            (f"{db}.guests", None),
            (f"{db}.hotels", "city"),
            (f"{db}.reservations", None),
            (f"{db}.reservations_by_start", "start_date"),
            (f"{db}.reservations_bucketed", None),
        ],
    )
    return db, report


def booking_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the booking warehouse into a fresh database; rows per table and partition."""
    return load_warehouse(spark, data_dir)[1]


def hotels_partition_prune(spark: SparkSession, data_dir: str, city: str = "Paris") -> DataFrame:
    """Hotels of ``city``, from a table partitioned by city: the catalog names the one partition
    that is listed and read, whatever the others hold. An empty name is stored as no city, so
    it finds nothing."""
    db = fresh_name("hotels")
    warehouse.create_database(spark, db, fresh_path(spark, db))
    warehouse.partitioned_insert(read_table(spark, data_dir, "hotels"), f"{db}.hotels", ["city"])
    return ops.hotels_in_city(spark.table(f"{db}.hotels"), city)


def booking_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the warehouse once and stores the twelve booking reports from its tables, each as
    Parquet under ``out_dir``; one row per report with its row count."""
    db, _ = load_warehouse(spark, data_dir)
    guests, hotels, reservations, bucketed = (spark.table(f"{db}.{t}") for t in ("guests", "hotels", "reservations", "reservations_bucketed"))
    reports = {
        "list_guests": ops.list_guests(guests),
        "hotels_in_city": ops.hotels_in_city(hotels, "Paris"),
        "reservation_details": ops.reservation_details(reservations, guests, hotels),
        "reservations_per_client": ops.reservations_per_client(reservations, guests),
        "clients_over_nights": ops.clients_over_nights(reservations, guests, 2),
        "hotels_per_client": ops.hotels_per_client(reservations, guests, hotels),
        "repeat_hotel_names": ops.repeat_hotel_names(reservations, hotels, 1),
        "hotels_without_reservations": ops.hotels_without_reservations(hotels, reservations),
        "clients_of_top_hotels": ops.clients_of_top_hotels(guests, reservations, hotels, 4),
        "revenue_by_hotel": ops.revenue_by_hotel(reservations, hotels),
        "revenue_by_city": ops.revenue_by_city(reservations, hotels),
        "bucketed_client_counts": ops.bucketed_client_counts(bucketed),
    }
    out = out_dir or fresh_path(spark, "booking_report")
    run_all({name: (lambda df=df, p=f"{out}/{name}": df.write.mode("errorifexists").parquet(p)) for name, df in reports.items()})
    return stored_row_counts({name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in reports.items()})


def load_bucketed_reservations(
    spark: SparkSession, data_dir: str, database: str | None = None, n_buckets: int = 4
) -> str:
    """Writes the typed reservations bucketed on ``client_id`` into a new catalog table,
    as the warehouse load does, and returns the table name."""
    db = database or fresh_name("bookings")
    warehouse.create_database(spark, db, fresh_path(spark, db))
    table = f"{db}.reservations_bucketed"
    typed = ops.typed_reservations(read_table(spark, data_dir, "reservations"))
    warehouse.bucketed_overwrite(typed, table, "client_id", n_buckets)
    return table


def bucketed_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations per client, read through the table bucketed on ``client_id``."""
    table = load_bucketed_reservations(spark, data_dir)
    return ops.bucketed_client_counts(spark.table(table))


def reservation_intake_run(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Splits the staged reservations into tables ``accepted`` (typed) and ``rejected`` (as
    staged) of a new database; returns each rejected one with every reason."""
    staged, guests, hotels = _tables(spark, data_dir, "reservations", "guests", "hotels")
    checked = materialize(ops.reservation_faults(staged, guests, hotels), "checked-reservations")
    db = database or fresh_name("intake")
    warehouse.create_database(spark, db, fresh_path(spark, db))
    is_good = F.size("faults") == 0
    run_all(
        {
            "accepted": lambda: warehouse.load_table(ops.typed_reservations(checked.where(is_good)), f"{db}.accepted"),
            "rejected": lambda: warehouse.load_table(checked.where(~is_good).select(*staged.columns), f"{db}.rejected"),
        }
    )
    return checked.select("reservation_id", F.explode("faults").alias("reason"))


def hotel_peak_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights sold and the busiest night of each hotel."""
    r, h = _tables(spark, data_dir, "reservations", "hotels")
    return ops.hotel_peak_nights(r, h)

"""Flight analysis jobs over the ``flights`` table.

``flight_report_run`` is the whole analysis: keep valid flights, then store the top
airports, route frequencies, delay rate by hour and carrier log volume. The other
functions are the single reports. The ``*_SQL`` constants state them in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import flights as ops
from tessera.operators import forecast
from tessera.plans.concurrent import output_row_counts, run_all
from tessera.session import fresh_path, materialize
from tessera.sources.delimited import delimited_scan, delimited_sink
from tessera.sources.tables import read_table

VALID_FLIGHTS_SQL = "SELECT * FROM flights WHERE cancelled = 0 AND diverted = 0"

_HOUR = (
    "CASE WHEN dep_time IS NULL THEN 0 "
    "WHEN regexp_full_match(trim(dep_time, ' ' || chr(9)), '[0-9]+') "
    "THEN TRY_CAST(trim(dep_time, ' ' || chr(9)) AS INTEGER) // 100 END"
)
_DELAYED = "CAST(arr_delay > 15 AS INTEGER)"

FLIGHT_DELAY_FLAGS_SQL = f"SELECT *, {_DELAYED} AS delayed, {_HOUR} AS hour FROM ({VALID_FLIGHTS_SQL})"

AIRPORT_VOLUME_SQL = f"""
WITH v AS ({VALID_FLIGHTS_SQL})
SELECT airport, COUNT(*) AS n_flights
FROM (SELECT origin AS airport FROM v UNION ALL SELECT dest FROM v) GROUP BY airport"""

TOP_AIRPORTS_SQL = f"""
SELECT * FROM ({AIRPORT_VOLUME_SQL}) WHERE airport IS NOT NULL
ORDER BY n_flights DESC, airport LIMIT 20"""


def _in_out_sql(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    on = " AND ".join([f"o.{c} = i.{c}" for c in keys] + ["o.airport = i.airport"])
    sel = "".join(f"coalesce(o.{c}, i.{c}) AS {c}, " for c in keys)
    return f"""
WITH v AS ({VALID_FLIGHTS_SQL}),
o AS (SELECT {k}origin AS airport, COUNT(*) AS n FROM v WHERE origin IS NOT NULL GROUP BY ALL),
i AS (SELECT {k}dest AS airport, COUNT(*) AS n FROM v WHERE dest IS NOT NULL GROUP BY ALL)
SELECT {sel}coalesce(o.airport, i.airport) AS airport, coalesce(o.n, 0) AS outbound,
       coalesce(i.n, 0) AS inbound, coalesce(o.n, 0) + coalesce(i.n, 0) AS total
FROM o FULL OUTER JOIN i ON {on}"""


AIRPORT_IN_OUT_SQL = _in_out_sql([])


def top_airports_by_period_sql(period: str = "year", measure: str = "total", k: int = 20) -> str:
    keys = ops.PERIODS[period]
    return f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {measure} DESC, airport) AS INTEGER) AS rank
  FROM ({_in_out_sql(keys)})) WHERE rank <= {k}"""


def carrier_year_volume_sql(log_offset: float = 0) -> str:
    return f"""
SELECT carrier, year, COUNT(*) AS n_flights, log10(COUNT(*) + {log_offset}) AS log_volume
FROM ({VALID_FLIGHTS_SQL}) GROUP BY carrier, year"""


CARRIER_RANKING_SQL = f"""
SELECT carrier, AVG(log_volume) AS avg_log_volume, MEDIAN(log_volume) AS median_log_volume
FROM ({carrier_year_volume_sql(0)}) GROUP BY carrier ORDER BY avg_log_volume DESC, carrier"""


def delay_rate_sql(keys: list[str]) -> str:
    cols = [f"{_HOUR} AS hour" if c == "hour" else c for c in keys]
    return f"""
SELECT {', '.join(keys)}, AVG(delayed) AS delay_rate
FROM (SELECT {', '.join(cols)}, {_DELAYED} AS delayed FROM ({VALID_FLIGHTS_SQL}))
GROUP BY {', '.join(keys)}"""


CARRIER_DELAY_BY_MONTH_SQL = delay_rate_sql(["carrier", "month"]) + " ORDER BY carrier NULLS LAST, month NULLS LAST"

ROUTE_FREQUENCY_SQL = f"""
SELECT airport_1, airport_2, COUNT(*) AS n_flights FROM (
  SELECT CASE WHEN origin IS NULL OR dest IS NULL THEN NULL ELSE least(origin, dest) END AS airport_1,
         CASE WHEN origin IS NULL OR dest IS NULL THEN NULL ELSE greatest(origin, dest) END AS airport_2
  FROM ({VALID_FLIGHTS_SQL}))
GROUP BY airport_1, airport_2 ORDER BY n_flights DESC, airport_1 NULLS LAST, airport_2 NULLS LAST"""

FLIGHT_REPORT_RUN_SQL = f"""
SELECT 'top20_airports' AS output_name, (SELECT COUNT(*) FROM ({TOP_AIRPORTS_SQL})) AS n_rows
UNION ALL SELECT 'top_routes', (SELECT COUNT(*) FROM ({ROUTE_FREQUENCY_SQL}))
UNION ALL SELECT 'delay_by_hour', (SELECT COUNT(*) FROM ({delay_rate_sql(['hour'])}))
UNION ALL SELECT 'carrier_log_volume', (SELECT COUNT(*) FROM ({carrier_year_volume_sql(0)}))"""


CARRIER_DISRUPTIONS_SQL = """
SELECT carrier, COUNT(*) AS n_flights, COUNT(*) FILTER (cancelled = 1) AS n_cancelled,
       COUNT(*) FILTER (diverted = 1) AS n_diverted, COUNT(*) FILTER (cancelled = 1) / COUNT(*) AS cancelled_share,
       CAST(coalesce(SUM(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(SUM(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(SUM(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(SUM(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(SUM(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM flights GROUP BY carrier"""


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid flights of the folder's flight table."""
    return ops.valid_flights(read_table(spark, data_dir, "flights"))


def read_flights_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Reads 29-column headerless flight files; ``NA`` and empty fields are NULL, and other
    text stays as written, blanks included."""
    return delimited_scan(spark, path, ops.FLIGHT_SCHEMA, sep=sep, trim=False, null_values=("NA", ""))


def flights_csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """The valid flights of the flight files at ``path``."""
    return ops.valid_flights(read_flights_csv(spark, path))


def carrier_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, cancelled and diverted flights and the minutes lost to each delay cause."""
    return ops.carrier_disruptions(read_table(spark, data_dir, "flights"))


def flight_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each flight of the last year arrives late, learned from earlier years."""
    return forecast.forecast_delays(valid(spark, data_dir))


def valid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights neither cancelled nor diverted."""
    return valid(spark, data_dir)


def flight_delay_flags(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Valid flights with the delayed flag and departure hour."""
    return ops.flight_delay_flags(valid(spark, data_dir), minutes)


def airport_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights touching each airport (origins and destinations)."""
    return ops.airport_volume(valid(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest airports."""
    return ops.top_airports(valid(spark, data_dir), k)


def airport_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound, inbound and total valid flights per airport."""
    return ops.airport_in_out(valid(spark, data_dir))


def top_airports_by_year(spark: SparkSession, data_dir: str, measure: str = "total", k: int = 20) -> DataFrame:
    """The ``k`` busiest airports within each year."""
    return ops.top_airports_by_period(valid(spark, data_dir), "year", measure, k)


def top_airports_by_month(spark: SparkSession, data_dir: str, measure: str = "total", k: int = 20) -> DataFrame:
    """The ``k`` busiest airports within each month."""
    return ops.top_airports_by_period(valid(spark, data_dir), "month", measure, k)


def top_airports_by_day(spark: SparkSession, data_dir: str, measure: str = "total", k: int = 20) -> DataFrame:
    """The ``k`` busiest airports within each day."""
    return ops.top_airports_by_period(valid(spark, data_dir), "day", measure, k)


def carrier_year_volume(spark: SparkSession, data_dir: str, log_offset: float = 0) -> DataFrame:
    """Valid flights per carrier and year with a log-scaled volume."""
    return ops.carrier_year_volume(valid(spark, data_dir), log_offset)


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by mean yearly log volume, with the median."""
    return ops.carrier_ranking(valid(spark, data_dir))


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of valid flights per departure hour."""
    return ops.delay_rate(valid(spark, data_dir), ["hour"])


def delay_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of valid flights per year."""
    return ops.delay_rate(valid(spark, data_dir), ["year"])


def delay_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of valid flights per month, pooling years."""
    return ops.delay_rate(valid(spark, data_dir), ["month"])


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of valid flights per weekday."""
    return ops.delay_rate(valid(spark, data_dir), ["day_of_week"])


def delay_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of valid flights per calendar day."""
    return ops.delay_rate(valid(spark, data_dir), ["year", "month", "day"])


def carrier_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share per carrier and month, pooling years."""
    return ops.carrier_delay_by_month(valid(spark, data_dir))


def route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights per unordered airport pair, most frequent first."""
    return ops.route_frequency(valid(spark, data_dir))


def run_flight_report(flights: DataFrame, out_dir: str) -> dict[str, str]:
    """Stores the four flight outputs as headerless tab-separated text under ``out_dir``
    and returns the folder of each by output name.

    The flights are read once, into counts that are stored under the shared folder. The four
    outputs start from these and are submitted together.
    """
    counts, n = materialize(ops.flight_counts(ops.valid_flights(flights)), "flight-counts"), "n_flights"
    outputs = {
        "top20_airports": ops.top_airports(counts.where("by_route"), 20, n=n),
        "top_routes": ops.route_frequency(counts.where("by_route"), n=n),
        "delay_by_hour": ops.delay_rate(counts.where("by_hour"), ["hour"], n=n),
        "carrier_log_volume": ops.carrier_year_volume(counts.where("by_carrier"), 0, n=n),
    }
    paths = {name: f"{out_dir}/{name}" for name in outputs}
    run_all({name: (lambda df=df, p=paths[name]: delimited_sink(df, p, sep="\t")) for name, df in outputs.items()})
    return paths


def flight_report_run(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Runs the flight analysis on the flight files at ``path``; one row per stored output with
    its row count, counted from the written files."""
    out = out_dir or fresh_path(spark, "flight_report")
    return output_row_counts(spark, run_flight_report(read_flights_csv(spark, path), out))

"""Flight reports.

Every report starts from ``valid_flights`` (neither cancelled nor diverted). Airport
counts come from one scan: each flight is expanded into its two ends, tagged outbound or
inbound, and summed per airport, instead of counting origins and destinations separately
and joining the two. Per-period rankings partition a window by period only, so each
window holds one period's airports, never the flights themselves.

A job that needs several reports counts its flights once with ``flight_counts``. Reports that
take ``n``, the name of a column, read such counts: a row then stands for ``n`` flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_blanks

FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
    "crs_arr_time", "carrier", "flight_num", "tail_num", "actual_elapsed", "crs_elapsed",
    "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in",
    "taxi_out", "cancelled", "cancellation_code", "diverted", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

# Column types of the 29 flight fields, in file order.
FLIGHT_SCHEMA = (
    "year int, month int, day int, day_of_week int, dep_time string, crs_dep_time string, "
    "arr_time string, crs_arr_time string, carrier string, flight_num int, tail_num string, "
    "actual_elapsed int, crs_elapsed int, air_time int, arr_delay int, dep_delay int, "
    "origin string, dest string, distance int, taxi_in int, taxi_out int, cancelled int, "
    "cancellation_code string, diverted int, carrier_delay int, weather_delay int, "
    "nas_delay int, security_delay int, late_aircraft_delay int"
)

PERIODS = {
    "year": ["year"],
    "month": ["year", "month"],
    "day": ["year", "month", "day"],
}


def valid_flights(flights: DataFrame) -> DataFrame:
    """Flights with ``cancelled = 0`` and ``diverted = 0``; a NULL flag drops the row."""
    return flights.where((F.col("cancelled") == 0) & (F.col("diverted") == 0))


def delayed_flag(minutes: int = 15):
    """1 when the arrival delay is above ``minutes``, 0 when not, NULL when unknown."""
    return (F.col("arr_delay") > F.lit(minutes)).cast("int")


def departure_hour():
    """Trimmed departure time read as an integer and divided by 100. NULL time gives 0;
    text that is not an unsigned integer gives NULL; ``2400`` gives 24."""
    t = strip_blanks(F.col("dep_time"))
    hhmm = F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    return F.when(F.col("dep_time").isNull(), F.lit(0)).otherwise(F.floor(hhmm / 100).cast("int"))


def flight_delay_flags(valid: DataFrame, minutes: int = 15) -> DataFrame:
    """Valid flights with ``delayed`` and ``hour`` added."""
    return valid.select(
        *FLIGHT_COLUMNS, delayed_flag(minutes).alias("delayed"), departure_hour().alias("hour")
    )


def flight_counts(valid: DataFrame) -> DataFrame:
    """Numbers of valid flights (``n_flights``) by route, by hour and delay, and by carrier and
    year, from one reading of the flights.

    ``by_route``, ``by_hour`` and ``by_carrier`` tell what a row counts by; its other columns are
    NULL. Both directions of a route are one row: ``origin`` has the lower code, or the only one.
    """
    both = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    keyed = valid.select(
        F.least("origin", "dest").alias("origin"), F.when(both, F.greatest("origin", "dest")).alias("dest"),
        departure_hour().alias("hour"), delayed_flag().alias("delayed"), "carrier", "year",
    )
    sets = {"by_route": ["origin", "dest"], "by_hour": ["hour", "delayed"], "by_carrier": ["carrier", "year"]}
    kinds = [(F.grouping(columns[0]) == 0).alias(name) for name, columns in sets.items()]
    return keyed.groupingSets(list(sets.values()), *keyed.columns).agg(*kinds, F.count(F.lit(1)).alias("n_flights"))


def _number(n: str | None) -> Column:
    """How many flights: the rows, or the sum of ``n`` where rows are counts."""
    return F.count(F.lit(1)) if n is None else F.sum(n)


def airport_volume(valid: DataFrame, n: str | None = None) -> DataFrame:
    """Flights touching each airport: every flight counts at its origin and destination."""
    ends = valid.select(F.explode(F.array("origin", "dest")).alias("airport"), *([n] if n else []))
    return ends.groupBy("airport").agg(_number(n).alias("n_flights"))


def top_airports(valid: DataFrame, k: int = 20, n: str | None = None) -> DataFrame:
    """The ``k`` busiest airports; ties broken by airport code."""
    return (
        airport_volume(valid, n)
        .where(F.col("airport").isNotNull())
        .orderBy(F.col("n_flights").desc(), F.col("airport").asc())
        .limit(k)
    )


def _ends(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    tagged = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        valid.select(*keys, F.inline(tagged))
        .where(F.col("airport").isNotNull())
    )


def airport_in_out(valid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Outbound, inbound and total valid flights per airport (and per ``keys``)."""
    return (
        _ends(valid, keys)
        .groupBy(*keys, "airport")
        .agg(F.sum("o").alias("outbound"), F.sum("i").alias("inbound"))
        .select(
            *keys,
            "airport",
            F.col("outbound").cast("bigint").alias("outbound"),
            F.col("inbound").cast("bigint").alias("inbound"),
            (F.col("outbound") + F.col("inbound")).cast("bigint").alias("total"),
        )
    )


def top_airports_by_period(
    valid: DataFrame, period: str = "year", measure: str = "total", k: int = 20
) -> DataFrame:
    """The ``k`` busiest airports within each year, month or day, ranked 1, 2, ... by
    ``measure`` (``total``, ``outbound`` or ``inbound``), ties by airport code."""
    if measure not in ("total", "outbound", "inbound"):
        raise ValueError(f"unknown measure {measure!r}")
    keys = PERIODS[period]
    counts = airport_in_out(valid, keys)
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc(), F.col("airport").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def carrier_year_volume(valid: DataFrame, log_offset: float = 0, n: str | None = None) -> DataFrame:
    """Valid flights per carrier and year, with ``log10(n_flights + log_offset)``."""
    return (
        valid.groupBy("carrier", "year")
        .agg(_number(n).alias("n_flights"))
        .withColumn("log_volume", F.log10(F.col("n_flights") + F.lit(log_offset)))
    )


def carrier_ranking(valid: DataFrame) -> DataFrame:
    """Carriers by mean yearly log volume, highest first, with the median too."""
    return (
        carrier_year_volume(valid, 0)
        .groupBy("carrier")
        .agg(
            F.avg("log_volume").alias("avg_log_volume"),
            F.median("log_volume").alias("median_log_volume"),
        )
        .orderBy(F.col("avg_log_volume").desc(), F.col("carrier").asc())
    )


def delay_rate(valid: DataFrame, by: Sequence[str], minutes: int = 15, n: str | None = None) -> DataFrame:
    """Mean of the delayed flag per ``by`` (a NULL key is its own group). Flights already counted
    have their hour and flag."""
    if n:
        known = F.when(F.col("delayed").isNotNull(), F.col(n))
        return valid.groupBy(*by).agg((F.sum(F.col("delayed") * known) / F.sum(known)).alias("delay_rate"))
    keyed = valid.select(
        *[departure_hour().alias("hour") if c == "hour" else F.col(c) for c in by],
        delayed_flag(minutes).alias("delayed"),
    )
    return keyed.groupBy(*by).agg(F.avg("delayed").alias("delay_rate"))


def carrier_delay_by_month(valid: DataFrame) -> DataFrame:
    """Delayed share per carrier and month, pooling years, sorted by both."""
    return delay_rate(valid, ["carrier", "month"]).orderBy(
        F.col("carrier").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


def route_frequency(valid: DataFrame, n: str | None = None) -> DataFrame:
    """Valid flights per unordered airport pair, most frequent first, no limit."""
    either_null = F.col("origin").isNull() | F.col("dest").isNull()
    a1 = F.when(~either_null, F.least("origin", "dest"))
    a2 = F.when(~either_null, F.greatest("origin", "dest"))
    return (
        valid.select(a1.alias("airport_1"), a2.alias("airport_2"), *([n] if n else []))
        .groupBy("airport_1", "airport_2")
        .agg(_number(n).alias("n_flights"))
        .orderBy(
            F.col("n_flights").desc(),
            F.col("airport_1").asc_nulls_last(),
            F.col("airport_2").asc_nulls_last(),
        )
    )


#: What airlines report as causes of a delay.
DELAY_CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]


def carrier_disruptions(flights: DataFrame) -> DataFrame:
    """Per carrier, over all of its flights: how many were cancelled and diverted, and the
    minutes lost to each delay cause. An unreported flag or delay adds nothing."""
    minutes = [F.coalesce(F.sum(f"{c}_delay"), F.lit(0)).alias(f"{c}_minutes") for c in DELAY_CAUSES]
    counts = [F.count_if(F.col(c) == 1).alias(f"n_{c}") for c in ("cancelled", "diverted")]
    totals = flights.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_flights"), *counts, *minutes)
    share = (F.col("n_cancelled") / F.col("n_flights")).alias("cancelled_share")
    return totals.select("carrier", "n_flights", "n_cancelled", "n_diverted", share, *[f"{c}_minutes" for c in DELAY_CAUSES])

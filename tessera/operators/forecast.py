"""Forecast of late arrivals from what is known when a flight takes off."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_blanks
from tessera.operators.flights import delayed_flag

#: Airports, carriers and times are hashed into so many features.
N_FEATURES = 1 << 16
FORECAST_COLUMNS = ["year", "month", "day", "carrier", "flight_num", "origin", "dest", "crs_dep_time", "dep_delay"]


def _known_at_departure(flights: DataFrame) -> DataFrame:
    classes = {
        "carrier_is": F.col("carrier"),
        "origin_is": F.col("origin"),
        "dest_is": F.col("dest"),
        "month_is": F.col("month").cast("string"),
        "weekday_is": F.col("day_of_week").cast("string"),
        "hour_is": F.floor(strip_blanks(F.col("crs_dep_time")).try_cast("int") / 100).cast("string"),
        "departure_is": F.when(F.col("dep_delay").isNull(), "unknown"),
    }
    amounts = {"departed_late": F.col("dep_delay") / 60, "taxied": F.col("taxi_out") / 60, "planned": F.col("crs_elapsed") / 600, "miles": F.col("distance") / 5000}
    # Bounded, so that a mistyped value can't outweigh everything else.
    amounts = {name: F.when(value.isNotNull(), F.greatest(F.lit(-4.0), F.least(F.lit(4.0), value))) for name, value in amounts.items()}
    known = flights.select(*FORECAST_COLUMNS, delayed_flag().alias("delayed"), *(c.alias(name) for name, c in (classes | amounts).items()))
    # Missing values add nothing to the features.
    return FeatureHasher(inputCols=[*classes, *amounts], outputCol="features", numFeatures=N_FEATURES).transform(known)


def forecast_delays(valid: DataFrame) -> DataFrame:
    """Flights of the last year in ``valid``, each with the probability that it arrives late.

    A logistic regression learns from all flights of earlier years whose arrival delay is
    known. It sees departure delay, taxi time, schedule, route and carrier, and nothing that
    is measured after take-off. Missing fields, and carriers or airports that are new in the
    last year, leave the forecast to the other fields. There are no rows without an earlier
    year. If no earlier arrival delay is known at all, every probability is 0.5.
    """
    years = valid.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    flights = _known_at_departure(valid)
    if years.first == years.last:
        return flights.limit(0).select(*FORECAST_COLUMNS, "delayed", F.lit(0.5).alias("late_probability"))
    earlier = flights.where((F.col("year") < years.last) & F.col("delayed").isNotNull())
    last = flights.where(F.col("year") == years.last)
    if earlier.isEmpty():
        return last.select(*FORECAST_COLUMNS, "delayed", F.lit(0.5).alias("late_probability"))
    model = LogisticRegression(labelCol="delayed", regParam=1e-3, maxIter=40).fit(earlier.select("features", "delayed"))
    return model.transform(last).select(*FORECAST_COLUMNS, "delayed", vector_to_array("probability")[1].alias("late_probability"))

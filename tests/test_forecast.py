from pyspark.sql import functions as F

from tessera.operators.flights import valid_flights
from tessera.operators.forecast import forecast_delays
from tessera.plans import flights as plans
from tessera.sources.tables import read_table

LATER = ["arr_time", "actual_elapsed", "air_time", "arr_delay", "taxi_in", "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def test_forecast_beats_calling_no_flight_late(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = plans.flight_delay_forecast(spark, f"{data_root}/{folder}").toPandas()
        valid = plans.valid(spark, f"{data_root}/{folder}")
        assert len(got) == valid.where(F.col("year") == valid.agg(F.max("year")).first()[0]).count()
        assert got.late_probability.between(0, 1).all()
        known = got[got.delayed.notna()]
        wrong = ((known.late_probability > 0.5) != (known.delayed == 1)).mean()
        assert wrong <= 0.6 * known.delayed.mean()


def test_forecast_sees_nothing_after_take_off(spark, sf01):
    flights = valid_flights(read_table(spark, sf01, "flights"))
    last = flights.agg(F.max("year")).first()[0]
    types = dict(flights.dtypes)
    hidden = flights.withColumns({c: F.when(F.col("year") < last, F.col(c)).otherwise(F.lit(None).cast(types[c])) for c in LATER})
    totals = [forecast_delays(f).agg(F.sum("late_probability"), F.count("*")).first() for f in (flights, hidden)]
    assert abs(totals[0][0] - totals[1][0]) < 1e-6 and totals[0][1] == totals[1][1]


def test_forecast_of_odd_flights(spark, sf01):
    flights = valid_flights(read_table(spark, sf01, "flights"))
    last = flights.agg(F.max("year")).first()[0]
    assert forecast_delays(flights.where(F.col("year") == last)).collect() == []
    assert forecast_delays(flights.limit(0)).collect() == []
    few = flights.where(F.col("year") >= last - 1).limit(300).unionByName(flights.where(F.col("year") == last).limit(5))
    # Earlier flights all on time, all late, and none with a known delay.
    for delay, low, high in ((0, 0, 0.01), (99, 0.99, 1), (None, 0.5, 0.5)):
        rows = forecast_delays(few.withColumn("arr_delay", F.lit(delay).cast("int")).withColumns({"carrier": F.lit(None).cast("string"), "dep_delay": F.lit(None).cast("int")})).collect()
        assert rows and all(low <= r.late_probability <= high for r in rows)

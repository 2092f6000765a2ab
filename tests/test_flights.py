import pytest

from tessera.plans import flights as plans

CASES = [
    (plans.valid_flights, plans.VALID_FLIGHTS_SQL, False),
    (plans.flight_delay_flags, plans.FLIGHT_DELAY_FLAGS_SQL, False),
    (plans.airport_volume, plans.AIRPORT_VOLUME_SQL, False),
    (plans.top_airports, plans.TOP_AIRPORTS_SQL, True),
    (plans.airport_in_out, plans.AIRPORT_IN_OUT_SQL, False),
    (plans.top_airports_by_year, plans.top_airports_by_period_sql("year"), False),
    (plans.top_airports_by_month, plans.top_airports_by_period_sql("month"), False),
    (plans.top_airports_by_day, plans.top_airports_by_period_sql("day"), False),
    (plans.carrier_year_volume, plans.carrier_year_volume_sql(0), False),
    (plans.carrier_ranking, plans.CARRIER_RANKING_SQL, True),
    (plans.delay_rate_by_hour, plans.delay_rate_sql(["hour"]), False),
    (plans.delay_rate_by_year, plans.delay_rate_sql(["year"]), False),
    (plans.delay_rate_by_month, plans.delay_rate_sql(["month"]), False),
    (plans.delay_rate_by_weekday, plans.delay_rate_sql(["day_of_week"]), False),
    (plans.delay_rate_by_day, plans.delay_rate_sql(["year", "month", "day"]), False),
    (plans.carrier_delay_by_month, plans.CARRIER_DELAY_BY_MONTH_SQL, True),
    (plans.route_frequency, plans.ROUTE_FREQUENCY_SQL, True),
    (plans.carrier_disruptions, plans.CARRIER_DISRUPTIONS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, fn, sql, ordered):
    from tests.oracle import assert_matches_sql

    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, data_dir), data_dir, sql, ordered=ordered)


def test_parameters(spark, sf01):
    from tests.oracle import assert_matches_sql

    from tessera.operators import flights as ops

    v = plans.valid(spark, sf01)
    assert_matches_sql(ops.top_airports_by_period(v, "month", "inbound", 5), sf01, plans.top_airports_by_period_sql("month", "inbound", 5))
    assert_matches_sql(ops.carrier_year_volume(v, 1), sf01, plans.carrier_year_volume_sql(1))


def test_airport_volume_properties(spark, sf01):
    v = plans.valid(spark, sf01)
    from tessera.operators import flights as ops

    n_valid = v.count()
    vol = ops.airport_volume(v)
    assert vol.agg({"n_flights": "sum"}).collect()[0][0] == 2 * n_valid
    io = ops.airport_in_out(v)
    joined = vol.join(io, "airport").where("n_flights != total").count()
    assert joined == 0


def test_edge_rows(spark):
    from tessera.operators import flights as ops

    cols = ops.FLIGHT_COLUMNS
    base = {c: None for c in cols}

    def row(**kw):
        r = dict(base, cancelled=0, diverted=0, **kw)
        return tuple(r[c] for c in cols)

    # Made-up flights: delays of 15, 16 and NULL; departure times NULL, NA, 5, 2400 and
    # padded; both directions of a route; a NULL airport; a NULL cancelled flag.
    rows = [
        row(arr_delay=15, dep_time=None, origin="AAA", dest="BBB"),
        row(arr_delay=16, dep_time="NA", origin="BBB", dest="AAA"),
        row(arr_delay=None, dep_time="5", origin=None, dest="AAA"),
        row(arr_delay=40, dep_time="2400", origin="AAA", dest="CCC"),
        row(arr_delay=40, dep_time=" 930 ", origin="AAA", dest="CCC"),
        tuple(dict(zip(cols, row(origin="ZZZ", dest="ZZZ")), cancelled=None)[c] for c in cols),
    ]
    df = ops.valid_flights(spark.createDataFrame(rows, ops.FLIGHT_SCHEMA))
    flags = [(r.delayed, r.hour) for r in ops.flight_delay_flags(df).collect()]
    assert flags == [(0, 0), (1, None), (None, 0), (1, 24), (1, 9)]
    routes = {(r.airport_1, r.airport_2): r.n_flights for r in ops.route_frequency(df).collect()}
    assert routes == {("AAA", "BBB"): 2, (None, None): 1, ("AAA", "CCC"): 2}
    io = {r.airport: (r.outbound, r.inbound, r.total) for r in ops.airport_in_out(df).collect()}
    assert io == {"AAA": (3, 2, 5), "BBB": (1, 1, 2), "CCC": (0, 2, 2)}


def test_csv_reader_round_trip(spark, scratch):
    from tessera.operators import flights as ops

    # Made-up flight lines with CRLF endings, NA and empty fields, padding and an extra field.
    lines = [
        "2020,1,2,3,NA,900,NA,1000,XX,12,N1,,,,NA,7,AAA,BBB,100,1,2,1,A,0,,,,,\r",
        "2020,1,2,3, 845 ,900,1000,1000,XX,12,N1,60,60,50,20,7,BBB,AAA,100,1,2,0,,0,20,0,0,0,0,extra\r",
    ]
    path = f"{scratch}/flights.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines))
    df = plans.read_flights_csv(spark, path)
    rows = df.collect()
    assert rows[0].dep_time is None and rows[0].arr_delay is None and rows[0].cancelled == 1
    # Text stays as written.
    assert rows[1].dep_time == " 845 " and rows[1].arr_delay == 20 and rows[1].late_aircraft_delay == 0
    assert ops.valid_flights(df).count() == 1


def test_top_k_breaks_ties_by_code(spark):
    from tessera.operators import flights as ops

    cols = ops.FLIGHT_COLUMNS

    def row(o, d, year=2020):
        r = dict.fromkeys(cols)
        r.update(cancelled=0, diverted=0, origin=o, dest=d, year=year, month=1, day=1)
        return tuple(r[c] for c in cols)

    # Made-up flights: CCC and BBB tie on volume at the cut of k=2; two years.
    flights = [row("AAA", "BBB"), row("AAA", "CCC"), row("AAA", "DDD", 2021), row("EEE", "FFF", 2021)]
    df = ops.valid_flights(spark.createDataFrame(flights, ops.FLIGHT_SCHEMA))
    assert [(r.airport, r.n_flights) for r in ops.top_airports(df, 2).collect()] == [("AAA", 3), ("BBB", 1)]
    by_year = [(r.year, r.airport, r.rank) for r in ops.top_airports_by_period(df, "year", "total", 2).orderBy("year", "rank").collect()]
    assert by_year == [(2020, "AAA", 1), (2020, "BBB", 2), (2021, "AAA", 1), (2021, "DDD", 2)]
    inbound = [(r.year, r.airport) for r in ops.top_airports_by_period(df, "year", "inbound", 1).orderBy("year").collect()]
    assert inbound == [(2020, "BBB"), (2021, "DDD")]


def test_report_reads_each_flight_once(spark, scratch):
    from tessera.operators import flights as ops

    # Made-up flights: both directions of a route, missing and equal ends, unknown delays,
    # unreadable and missing times, flights without a carrier or year, and every one of them twice.
    base = dict.fromkeys(ops.FLIGHT_COLUMNS) | {"cancelled": 0, "diverted": 0}
    ends = [("AAA", "BBB"), ("BBB", "AAA"), (None, "AAA"), ("AAA", None), (None, None), ("CCC", "CCC")]
    times = [None, "NA", "5", "2400", " 930 "]
    rows = [
        base | {"origin": o, "dest": d, "dep_time": times[k % 5], "arr_delay": [None, 15, 16][k % 3], "carrier": ["XX", None][k % 2], "year": [2020, 2021, None][k % 3]}
        for k, (o, d) in enumerate(ends * 5)
    ]
    rows += [base | {"cancelled": 1, "origin": "ZZZ"}, base | {"diverted": None, "origin": "ZZZ"}]
    flights = spark.createDataFrame([tuple(r.values()) for r in rows * 2], ops.FLIGHT_SCHEMA)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    paths = plans.run_flight_report(flights.mapInArrow(counted, flights.schema), f"{scratch}/report")
    assert read.value == len(rows) * 2

    valid = ops.valid_flights(flights)
    want = {
        "top20_airports": ops.top_airports(valid), "top_routes": ops.route_frequency(valid),
        "delay_by_hour": ops.delay_rate(valid, ["hour"]), "carrier_log_volume": ops.carrier_year_volume(valid),
    }
    for name, report in want.items():
        lines = ["\t".join("" if v is None else str(v) for v in r) for r in report.collect()]
        assert sorted(r.value for r in spark.read.text(paths[name]).collect()) == sorted(lines), name

import pytest

from tessera.plans import bookings as plans

CASES = [
    (plans.list_guests, plans.LIST_GUESTS_SQL, False),
    (plans.hotels_in_city, plans.HOTELS_IN_PARIS_SQL, False),
    (plans.reservation_details, plans.RESERVATION_DETAILS_SQL, False),
    (plans.reservations_per_client, plans.RESERVATIONS_PER_CLIENT_SQL, True),
    (plans.clients_over_nights, plans.clients_over_nights_sql(), False),
    (plans.hotels_per_client, plans.HOTELS_PER_CLIENT_SQL, False),
    (plans.repeat_hotel_names, plans.repeat_hotel_names_sql(), False),
    (plans.hotels_without_reservations, plans.HOTELS_WITHOUT_RESERVATIONS_SQL, False),
    (plans.clients_of_top_hotels, plans.clients_of_top_hotels_sql(), False),
    (plans.revenue_by_hotel, plans.REVENUE_BY_HOTEL_SQL, True),
    (plans.revenue_by_city, plans.REVENUE_BY_CITY_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, fn, sql, ordered):
    from tests.oracle import assert_matches_sql

    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, data_dir), data_dir, sql, ordered=ordered)


def test_thresholds_are_parameters(spark, sf01):
    from tests.oracle import assert_matches_sql

    assert_matches_sql(plans.clients_over_nights(spark, sf01, above=30), sf01, plans.clients_over_nights_sql(30))
    assert_matches_sql(plans.repeat_hotel_names(spark, sf01, above=60), sf01, plans.repeat_hotel_names_sql(60))
    assert_matches_sql(plans.clients_of_top_hotels(spark, sf01, above=2), sf01, plans.clients_of_top_hotels_sql(2))


def test_edge_rows(spark):
    from tessera.operators import bookings as ops

    # Made-up booking rows: two hotels sharing a name, an unbooked hotel, an unknown and a
    # NULL client, totals of exactly 2 and 3 nights, an invalid date, a price overflow,
    # a repeated (double-loaded) reservation and a guest id with two different rows.
    guests = spark.createDataFrame(
        [(1, "Ann", "a@x", "01"), (1, "Ann", "a@x", "01"), (2, "Bob", None, None), (3, "Cy", "c@x", "03"), (3, "Cy", "C@X", "03")],
        "client_id bigint, client_name string, email string, phone string",
    )
    hotels = spark.createDataFrame(
        [(10, "Le Nord", "Paris", 5), (11, "Le Nord", "paris", 3), (12, "Vide", " Paris ", None)],
        "hotel_id bigint, hotel_name string, city string, stars int",
    )
    res = spark.createDataFrame(
        [
            (100, 1, 10, "2024-01-01", "2024-01-03", "100.00"),
            (101, 2, 11, "2024-01-01", "2024-01-04", " 50.5 "),
            (101, 2, 11, "2024-01-01", "2024-01-04", " 50.5 "),
            (102, 9, 10, "2024-02-30", "2024-03-01", "123456789.00"),
            (103, None, 99, "2024-01-01", "2024-01-02", "NA"),
            (104, 3, 10, "2024-01-05", "2024-01-06", "1.00"),
        ],
        "reservation_id bigint, client_id bigint, hotel_id bigint, start_date string, end_date string, total_price string",
    )
    nights = {r.client_id: r.total_nights for r in ops.clients_over_nights(res, guests, 2).collect()}
    assert nights == {2: 6}
    assert {r.hotel_name for r in ops.hotels_without_reservations(hotels, res).collect()} == {"Vide"}
    assert {tuple(r) for r in ops.repeat_hotel_names(res, hotels, 1).collect()} == {("Le Nord", 5)}
    revenue = {r.city: r.revenue for r in ops.revenue_by_city(res, hotels).collect()}
    assert str(revenue["Paris"]) == "101.00" and str(revenue["paris"]) == "101.00"
    assert [r.hotel_id for r in ops.hotels_in_city(hotels).collect()] == [10]
    details = ops.reservation_details(res, guests, hotels).collect()
    assert sorted(r.reservation_id for r in details) == [100, 101, 101, 104, 104]
    assert {tuple(r) for r in ops.clients_of_top_hotels(guests, res, hotels, 4).collect()} == {(1, "Ann"), (3, "Cy")}
    assert {r.client_id: r.hotels for r in ops.hotels_per_client(res, guests, hotels).collect()} == {1: "Le Nord", 2: "Le Nord", 3: "Le Nord"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reservation_details_salted_path(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    d = f"{data_root}/{folder}"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = plans.reservation_details(spark, d)
        assert "_salt" in df._jdf.queryExecution().executedPlan().toString()
        assert_matches_sql(df, d, plans.RESERVATION_DETAILS_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

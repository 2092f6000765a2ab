"""Sales, reservation intake, hotel peaks, the search index and words by hour."""

import datetime as dt

import pytest

from tessera.plans import bookings, purchases, streams, text

JOBS = [
    (purchases.sales_by_town_and_product, purchases.SALES_BY_TOWN_AND_PRODUCT_SQL),
    (bookings.reservation_intake_run, bookings.RESERVATION_INTAKE_RUN_SQL),
    (bookings.hotel_peak_nights, bookings.HOTEL_PEAK_NIGHTS_SQL),
    (text.text_search_index, text.TEXT_SEARCH_INDEX_SQL),
    (streams.stream_hourly_top_words, streams.STREAM_HOURLY_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, folder, job, sql):
    from tests.oracle import assert_matches_sql

    assert_matches_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_every_reservation_is_in_one_table(spark, odd):
    bookings.reservation_intake_run(spark, odd, "intake_test")
    staged = spark.read.parquet(f"{odd}/reservations.parquet")
    accepted, rejected = spark.table("intake_test.accepted"), spark.table("intake_test.rejected")
    ids = [r[0] for t in (accepted, rejected) for r in t.select("reservation_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in staged.select("reservation_id").distinct().collect())
    assert accepted.where("start_date is null or total_price is null").count() == 0
    assert rejected.exceptAll(staged).count() == 0


def test_peaks_of_few_stays(spark):
    from tessera.operators.bookings import hotel_peak_nights

    # Made-up stays: two that meet on the 3rd, one that starts as another ends, one of years,
    # a copy, one that ends before it starts and one with a date that can't be read.
    stays = [(1, 7, "2024-01-01", "2024-01-04"), (2, 7, "2024-01-03", "2024-01-05"), (2, 7, "2024-01-03", "2024-01-05"), (3, 7, "2024-01-05", "2024-01-06"),
             (4, 8, "2000-01-01", "2020-01-01"), (5, 9, "2024-01-05", "2024-01-01"), (6, 9, "N/A", "2024-01-01"), (7, 99, "2024-01-01", "2024-01-02")]
    reservations = spark.createDataFrame([(i, 1, h, a, b, "1") for i, h, a, b in stays], "reservation_id long, client_id long, hotel_id long, start_date string, end_date string, total_price string")
    hotels = spark.createDataFrame([(7, "A"), (8, "A"), (9, "B")], "hotel_id long, hotel_name string")
    assert sorted(map(tuple, hotel_peak_nights(reservations, hotels).collect())) == [
        (7, "A", 6, 2, dt.date(2024, 1, 3)), (8, "A", 7305, 1, dt.date(2000, 1, 1)), (9, "B", 0, 0, None),
    ]

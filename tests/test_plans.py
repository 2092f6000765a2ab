"""Physical plan checks: the reports stay inside the JVM, top-k is a bounded sort, and
scans read only the columns a report uses."""

import pytest

from tessera.plans import bookings, cells, employees, flights, movies, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    bookings.list_guests, bookings.hotels_in_city, bookings.reservation_details,
    bookings.reservations_per_client, bookings.clients_over_nights, bookings.hotels_per_client,
    bookings.repeat_hotel_names, bookings.hotels_without_reservations, bookings.clients_of_top_hotels,
    bookings.revenue_by_hotel, bookings.revenue_by_city,
    employees.avg_salary_by_department, employees.headcount_by_department,
    employees.employees_with_department, employees.top_salary_department, employees.largest_department,
    employees.departments_without_employees, employees.high_earners, employees.employee_count,
    employees.employees_in_city, employees.salary_by_city,
    flights.valid_flights, flights.flight_delay_flags, flights.airport_volume, flights.top_airports,
    flights.airport_in_out, flights.top_airports_by_year, flights.top_airports_by_month,
    flights.top_airports_by_day, flights.carrier_year_volume, flights.carrier_ranking,
    flights.delay_rate_by_hour, flights.delay_rate_by_year, flights.delay_rate_by_month,
    flights.delay_rate_by_weekday, flights.delay_rate_by_day, flights.carrier_delay_by_month,
    flights.route_frequency,
    cells.cells_lookup, cells.cells_scan, cells.product_price_total, cells.price_quantity_total,
    cells.cells_row_count,
    text.partial_count_merge, text.distinct_words_approx,
    movies.movies_with_year, movies.movies_per_year, movies.movies_per_genre,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_evaluation(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_a_bounded_sort(spark, sf01):
    assert "TakeOrderedAndProject" in _plan(flights.top_airports(spark, sf01))


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(bookings.revenue_by_city(spark, sf01))
    assert "ReadSchema: struct<hotel_id:bigint,total_price:string>" in plan
    assert "ReadSchema: struct<hotel_id:bigint,city:string>" in plan
    plan = _plan(flights.route_frequency(spark, sf01))
    assert "ReadSchema: struct<origin:string,dest:string,cancelled:int,diverted:int>" in plan
    assert "PushedFilters: [IsNotNull(cancelled), IsNotNull(diverted), EqualTo(cancelled,0), EqualTo(diverted,0)]" in plan


def test_dimension_join_after_aggregate(spark, sf01):
    plan = _plan(bookings.revenue_by_hotel(spark, sf01))
    # The reservations are summed per hotel (partially, then finally) below the join.
    join_at = plan.index("Join")
    assert plan.index("partial_sum", join_at) > join_at

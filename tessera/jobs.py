"""The jobs that run over a folder of tables, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import bookings, cells, employees, flights, movies, purchases, streams, text

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Booking warehouse
    "booking_warehouse_load": bookings.booking_warehouse_load,
    "booking_report_run": bookings.booking_report_run,
    "hotels_partition_prune": bookings.hotels_partition_prune,
    "hotel_peak_nights": bookings.hotel_peak_nights,
    "reservation_intake_run": bookings.reservation_intake_run,
    "list_guests": bookings.list_guests,
    "hotels_in_city": bookings.hotels_in_city,
    "reservation_details": bookings.reservation_details,
    "reservations_per_client": bookings.reservations_per_client,
    "clients_over_nights": bookings.clients_over_nights,
    "hotels_per_client": bookings.hotels_per_client,
    "repeat_hotel_names": bookings.repeat_hotel_names,
    "hotels_without_reservations": bookings.hotels_without_reservations,
    "clients_of_top_hotels": bookings.clients_of_top_hotels,
    "revenue_by_hotel": bookings.revenue_by_hotel,
    "revenue_by_city": bookings.revenue_by_city,
    "bucketed_client_counts": bookings.bucketed_client_counts,
    # Staff reports
    "staff_report_run": employees.staff_report_run,
    "avg_salary_by_department": employees.avg_salary_by_department,
    "headcount_by_department": employees.headcount_by_department,
    "employees_with_department": employees.employees_with_department,
    "top_salary_department": employees.top_salary_department,
    "largest_department": employees.largest_department,
    "departments_without_employees": employees.departments_without_employees,
    "high_earners": employees.high_earners,
    "employee_count": employees.employee_count,
    "employees_in_city": employees.employees_in_city,
    "salary_by_city": employees.salary_by_city,
    # Flight analysis
    "carrier_disruptions": flights.carrier_disruptions,
    "valid_flights": flights.valid_flights,
    "flight_delay_flags": flights.flight_delay_flags,
    "airport_volume": flights.airport_volume,
    "top_airports": flights.top_airports,
    "airport_in_out": flights.airport_in_out,
    "top_airports_by_year": flights.top_airports_by_year,
    "top_airports_by_month": flights.top_airports_by_month,
    "top_airports_by_day": flights.top_airports_by_day,
    "carrier_year_volume": flights.carrier_year_volume,
    "carrier_ranking": flights.carrier_ranking,
    "delay_rate_by_hour": flights.delay_rate_by_hour,
    "delay_rate_by_year": flights.delay_rate_by_year,
    "delay_rate_by_month": flights.delay_rate_by_month,
    "delay_rate_by_weekday": flights.delay_rate_by_weekday,
    "delay_rate_by_day": flights.delay_rate_by_day,
    "carrier_delay_by_month": flights.carrier_delay_by_month,
    "route_frequency": flights.route_frequency,
    # Keyed tables
    "sales_by_town_and_product": purchases.sales_by_town_and_product,
    "product_price_total": cells.product_price_total,
    "user_cells_put_get": cells.user_cells_put_get,
    "cells_upsert": cells.cells_upsert,
    "cells_lookup": cells.cells_lookup,
    "cells_scan": cells.cells_scan,
    "price_quantity_total": cells.price_quantity_total,
    "cells_row_count": cells.cells_row_count,
    # Text
    "python_streaming_word_count": text.python_streaming_word_count,
    "text_search_index": text.text_search_index,
    "partial_count_merge": text.partial_count_merge,
    "distinct_words_approx": text.distinct_words_approx,
    # Movies
    "viewer_json_convert": movies.viewer_json_convert,
    "json_ingest_report": movies.json_ingest_report,
    "movie_report_run": movies.movie_report_run,
    "movies_with_year": movies.movies_with_year,
    "movies_per_year": movies.movies_per_year,
    "movies_per_genre": movies.movies_per_genre,
    "unpack_ratings": movies.unpack_ratings,
    "user_rating_stats": movies.user_rating_stats,
    "movie_rating_stats": movies.movie_rating_stats,
    "top_movies": movies.top_movies,
    "genre_ratings_by_gender": movies.genre_ratings_by_gender,
    "similar_movies": movies.similar_movies,
    "movie_recommendation_run": movies.movie_recommendation_run,
    # Streams
    "stream_word_count": streams.stream_word_count,
    "word_event_producer": streams.word_event_producer,
    "stream_hourly_top_words": streams.stream_hourly_top_words,
    "stream_running_count": streams.stream_running_count,
    "event_publish_consume": streams.event_publish_consume,
    "running_count_batch": streams.running_count_batch,
}

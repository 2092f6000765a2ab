"""Readers for the raw input files of each subject area.

They return DataFrames with the same columns as the tables the jobs read, so every job can
start from the original delimited files as well as from Parquet tables. Fields keep their
text as the files hold it (padding, ``NA``, empty values); the jobs clean them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.delimited import delimited_scan

GUEST_FIELDS = "client_id bigint, client_name string, email string, phone string"
HOTEL_FIELDS = "hotel_id bigint, hotel_name string, city string, stars int"
RESERVATION_FIELDS = (
    "reservation_id bigint, client_id bigint, hotel_id bigint, start_date string, "
    "end_date string, total_price string"
)
EMPLOYEE_FIELDS = (
    "employee_id string, name string, gender string, salary string, dept_id string, "
    "city string, country string"
)
DEPARTMENT_FIELDS = "dept_id int, dept_name string"
MOVIE_FIELDS = "movie_id string, title string, genres string, release_note string, source_tag string"
PURCHASE_FIELDS = (
    "purchase_date string, purchase_time string, town string, product string, price string, "
    "payment string"
)


def read_guests(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated guest file with a header line; columns bind by header name."""
    return delimited_scan(spark, path, GUEST_FIELDS, sep=",", header=True, trim=False)


def read_hotels(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated hotel file with a header line. Columns bind by header name, so a
    file listing city before stars still fills each column correctly."""
    return delimited_scan(spark, path, HOTEL_FIELDS, sep=",", header=True, trim=False)


def read_reservations(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated reservation file with a header line; dates and price stay text."""
    return delimited_scan(spark, path, RESERVATION_FIELDS, sep=",", header=True, trim=False)


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated employee file, every field as text, padding kept."""
    return delimited_scan(spark, path, EMPLOYEE_FIELDS, sep=",", trim=False)


def read_departments(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated department file."""
    return delimited_scan(spark, path, DEPARTMENT_FIELDS, sep=",")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated movie file. Header lines (first field ``_id``) may recur anywhere;
    they are kept here and dropped by the movie jobs."""
    return delimited_scan(spark, path, MOVIE_FIELDS, sep="\t", trim=False)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated purchase file, every field as text."""
    return delimited_scan(spark, path, PURCHASE_FIELDS, sep="\t", trim=False)

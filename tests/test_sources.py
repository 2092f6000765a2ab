import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import parsing
from tessera.sources.delimited import delimited_scan, delimited_sink
from tessera.sources.text import text_scan, text_sink_if_absent


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_delimited_positional_read(spark, scratch):
    # Made-up staff lines: CRLF endings, no final newline, short and long rows, padding,
    # NA, a literal quote.
    _write(f"{scratch}/e.txt", 'E1,Ann , F ,1000 ,101,Paris,FR\r\nE2,"Bob",M,NA\r\nE3,Cy,M, 7 ,102,Lyon,FR,extra')
    df = delimited_scan(
        spark, f"{scratch}/e.txt",
        "employee_id string, name string, gender string, salary int, dept_id int, city string",
        null_values=("NA", ""),
    )
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("E1", "Ann", "F", 1000, 101, "Paris"),
        ("E2", '"Bob"', "M", None, None, None),
        ("E3", "Cy", "M", 7, 102, "Lyon"),
    ]


def test_delimited_header_binds_by_name(spark, scratch):
    # A made-up hotel file with city before stars, while the schema has stars first.
    _write(f"{scratch}/h.txt", "hotel_id,hotel_name,city,stars\n1,Le Nord,Paris,4\n2,Sud,Nice,x\n")
    df = delimited_scan(spark, f"{scratch}/h.txt", "hotel_id int, hotel_name string, stars int, city string", header=True)
    assert [tuple(r) for r in df.collect()] == [(1, "Le Nord", 4, "Paris"), (2, "Sud", None, "Nice")]


def test_delimited_sink_round_trip_and_guards(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("b c", None, "x")], "k string, n int, s string")
    delimited_sink(df, f"{scratch}/out")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["a\t1\t", "b c\t\tx"]
    with pytest.raises(Exception):
        delimited_sink(df, f"{scratch}/out")
    bad = spark.createDataFrame([("has\ttab",)], "k string")
    with pytest.raises(Exception):
        delimited_sink(bad, f"{scratch}/bad")


def test_write_if_absent_keeps_existing_data(spark, scratch):
    first = spark.createDataFrame([("one\r",), ("two",)], "line string")
    second = spark.createDataFrame([("three",)], "line string")
    path = f"{scratch}/deep/er/lines"
    text_sink_if_absent(first, path)
    text_sink_if_absent(second, path)
    assert sorted(r.line for r in text_scan(spark, path, line_sep="\n").collect()) == ["one\r", "two"]


def _python_int(s):
    t = s.strip(" \t")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31 else None


def _python_amount(s):
    def finite(t):
        t = t.strip(" \t")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return None
        v = float(t)
        return v if math.isfinite(v) else None

    if s is None:
        return 0.0
    first = finite(s)
    if first is not None:
        return first
    second = finite(s.replace(",", "."))
    return second if second is not None else 0.0


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" \t0123456789+-.,eENaAbc", max_size=12),
    st.sampled_from(["1,5", "1,234.50", "NaN", "abc", "", " 12 ", "\t3.5\t", "1e400", "-0", "99999999999"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_lenient_parsers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        parsing.int_or_null(F.col("s")).alias("i"), parsing.lenient_amount(F.col("s")).alias("a")
    ).collect()
    for v, r in zip(values, got):
        assert r.i == (None if v is None else _python_int(v))
        want = _python_amount(v)
        assert r.a == pytest.approx(want) or (math.isnan(want) and math.isnan(r.a))


def test_dates_and_decimals(spark):
    df = spark.createDataFrame(
        [("2024-02-29",), ("2024-02-30",), ("31/12/2024",), (" 2024-01-05 ",), ("2024-1-5",), ("N/A",), ("",), (None,)],
        "s string",
    )
    got = [r.d for r in df.select(parsing.iso_date_or_null(F.col("s")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, "2024-01-05", None, None, None, None]
    prices = spark.createDataFrame([(" 12.50 ",), ("NA",), ("123456789.00",), ("99999999.99",), (None,)], "s string")
    got = [r.p for r in prices.select(parsing.decimal_or_null(F.col("s")).alias("p")).collect()]
    assert [str(p) if p is not None else None for p in got] == ["12.50", None, None, "99999999.99", None]


def test_raw_file_readers_feed_the_jobs(spark, scratch):
    from tessera.operators import bookings, employees, movies
    from tessera.sources import files

    # Made-up raw files: headers in another column order, padding, NA, CRLF, a repeated
    # header line inside the movie data.
    _write(f"{scratch}/hotels.txt", "hotel_id,hotel_name,city,stars\r\n1,Le Nord,Paris,4\r\n2,Sud,Nice,5\r\n")
    _write(f"{scratch}/res.txt", "reservation_id,client_id,hotel_id,start_date,end_date,total_price\n7,1,1,2024-01-01,2024-01-03, 10.50 \n8,2,2,2024-01-01,2024-01-02,NA\n")
    hotels = files.read_hotels(spark, f"{scratch}/hotels.txt")
    res = files.read_reservations(spark, f"{scratch}/res.txt")
    got = {r.city: str(r.revenue) if r.revenue is not None else None for r in bookings.revenue_by_city(res, hotels).collect()}
    assert got == {"Paris": "10.50", "Nice": None}
    assert [r.hotel_name for r in bookings.hotels_in_city(hotels).collect()] == ["Le Nord"]

    _write(f"{scratch}/emp.txt", "E1,Ann,Female, 70000 , 101,Paris,FR\r\nE2,Bob,Male,NA,102, Lyon ,FR\r\n")
    _write(f"{scratch}/dept.txt", "101,Ventes\r\n102,Achats\r\n")
    emp = files.read_employees(spark, f"{scratch}/emp.txt")
    dept = files.read_departments(spark, f"{scratch}/dept.txt")
    assert {r.city: r.total_salary for r in employees.salary_by_city(emp).collect()} == {"Paris": 70000, "Lyon": None}
    assert {r.dept_name for r in employees.departments_with_gender(emp, dept).collect()} == {"Ventes"}

    _write(f"{scratch}/movies.tsv", "_id\ttitle\tgenres\tnote\ttag\n1\tA (1999)\tDrama|War\t\tx\n_id\ttitle\tgenres\tnote\ttag\n2\tB\t\t\ty\n")
    m = files.read_movies(spark, f"{scratch}/movies.tsv")
    assert sorted((r.movie_id, r.year) for r in movies.movies_with_year(m).collect()) == [("1", 1999), ("2", None)]


FIELD = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)), max_size=8))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))), min_size=1, max_size=20))
def test_sink_then_scan_round_trips(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("round") / "out")
    df = spark.createDataFrame(rows, "a string, b string, n int")
    delimited_sink(df, path, sep="\t")
    back = delimited_scan(spark, path, "a string, b string, n int", sep="\t", trim=False, null_values=("",))
    # NULL and empty text both travel as an empty field and read back as NULL.
    def order(r):
        return tuple((x is None, str(x)) for x in r)

    want = sorted((((a or None), (b or None), n) for a, b, n in rows), key=order)
    got = sorted((tuple(r) for r in back.collect()), key=order)
    assert got == want

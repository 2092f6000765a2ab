import json
import time
from collections import defaultdict

import pytest

from tessera.plans import movies as plans
from tessera.sources.users_json import json_users_ingest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_matches_sql(spark, data_root, folder):
    from tests.oracle import assert_matches_sql

    d = f"{data_root}/{folder}"
    assert_matches_sql(plans.movies_with_year(spark, d), d, plans.MOVIES_WITH_YEAR_SQL)
    assert_matches_sql(plans.movies_per_year(spark, d), d, plans.MOVIES_PER_YEAR_SQL)
    assert_matches_sql(plans.movies_per_genre(spark, d), d, plans.MOVIES_PER_GENRE_SQL)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversion_accounts_for_every_line(spark, data_root, folder):
    from tessera.sources.tables import read_table

    d = f"{data_root}/{folder}"
    report = plans.json_ingest_report(spark, d).collect()
    assert sum(r.written for r in report) == plans.viewer_json_convert(spark, d).count()
    by_lines = [r for r in report if r.lines_read is not None]
    assert all(r.lines_read == r.written + r.skipped for r in by_lines)
    if len(by_lines) == len(report):
        assert sum(r.lines_read for r in report) == read_table(spark, d, "viewer_lines").count()


def _stats(ratings, column):
    acc = defaultdict(list)
    for r in ratings:
        acc[r[column]].append(r.rating)
    return {k: (len(v), sum(v) / len(v)) for k, v in acc.items()}


def test_rating_reports_match_the_unpacked_ratings(spark, sf01):
    ratings = plans.unpack_ratings(spark, sf01).collect()
    by_user = _stats(ratings, "user_id")
    got = {r.user_id: (r.n_ratings, r.avg_rating) for r in plans.user_rating_stats(spark, sf01).collect()}
    assert got.keys() == by_user.keys()
    assert all(got[k][0] == by_user[k][0] and got[k][1] == pytest.approx(by_user[k][1]) for k in got)
    by_movie = _stats(ratings, "movie_id")
    got = {r.movie_id: (r.n_ratings, r.avg_rating) for r in plans.movie_rating_stats(spark, sf01).collect()}
    assert got.keys() == by_movie.keys()
    ranked = sorted(
        ((m, n, a) for m, (n, a) in by_movie.items() if n >= 20), key=lambda t: (-round(t[2], 12), -t[1], t[0])
    )[:50]
    top = [(r.movie_id, r.n_ratings) for r in plans.top_movies(spark, sf01).collect()]
    assert top == [(m, n) for m, n, _ in ranked]
    rows = {r.output_name: r.n_rows for r in plans.movie_report_run(spark, sf01).collect()}
    assert rows["user_rating_stats"] == len(by_user)
    assert rows["movie_rating_stats"] == len(by_movie)
    assert rows["movies_per_year"] == plans.movies_per_year(spark, sf01).count()
    assert rows["movies_per_genre"] == plans.movies_per_genre(spark, sf01).count()
    assert rows["top_movies"] == min(50, len(ranked))


def test_edge_lines(spark, scratch):
    from tessera.sources.users_json import json_users_ingest

    # Made-up user lines covering each variant of the user files.
    lines = [
        ("a.json", 1, '{"_id": 1, "name": "A", "movies": [{"movieId": 5, "rating": 4.5, "timestamp": 9}, [7, 2, 3], {"id": "x", "rating": 1}]}'),
        ("a.json", 2, "{'_id': 2, 'name': None, 'gender': 'F', 'movies': [{'id': 3, 'rating': 2, 'timestamp': 1}]}"),
        ("a.json", 3, ""),
        ("a.json", 4, "[1, 2, 3]"),
        ("a.json", 5, '{"_id": null, "name": "no id"}'),
        ("a.json", 6, '{"_id": 6, "movies": "1:2:3|4:5:6|7"}'),
        ("a.json", 7, '{"_id": 7, "ratings": [{"movieid": 1, "rating": 5, "timestamp": 2}]}'),
        ("a.json", 8, '{"_id": 8, "movies": [{"movieid": 1'),
        ("a.json", 9, '{"_id": 9, "movies": []},'),
        # Other names: the first three values count in the order they are written.
        ("a.json", 10, '{"_id": 12, "movies": [{"mid": 5, "score": 4, "at": 9}, {"z": 1, "b": "2", "a": 3.7, "c": 8}]}'),
        # JSON's null counts as absent.
        ("a.json", 11, '{"_id": 13, "movies": null, "ratings": [{"movieid": null, "id": 6, "rating": 1, "timestamp": 2}]}'),
        ("a.json", 12, '{"_id": 14, "name": "tab\\there \\\\t"}'),
        # No line yields a user, and the file does not begin like an array.
        ("c.json", 1, "junk"),
        ("c.json", 2, "[1]"),
        # b.json is one array spread over lines: no line of it is a whole object.
        ("b.json", 1, "["),
        ("b.json", 2, '{"_id": 10, "movies": [[1, 2, 3]]},'),
        ("b.json", 3, '{"_id": 11, "occupation": "x",'),
        ("b.json", 4, '"movies": null}'),
        ("b.json", 5, "]"),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    users, report = json_users_ingest(df)
    assert _sorted([tuple(r)[2:] for r in users.collect()]) == _sorted([
        ("1", "A", "", "", "", "5:4:9|7:2:3"),
        ("2", "", "F", "", "", "3:2:1"),
        ("6", "", "", "", "", "1:2:3|4:5:6"),
        ("7", "", "", "", "", "1:5:2"),
        ("12", "", "", "", "", "5:4:9|1:2:3"),
        ("13", "", "", "", "", "6:1:2"),
        ("14", "tab\there \\t", "", "", "", ""),
        ("10", "", "", "", "", "1:2:3"),
        ("11", "", "", "", "x", ""),
    ])
    assert _sorted([tuple(r) for r in report.collect()]) == [("a.json", 12, 7, 5), ("b.json", None, 2, None), ("c.json", 2, 0, 2)]
    plans.convert_users(spark, df, f"{scratch}/users")
    assert _sorted([tuple(r)[1] or "" for r in plans.read_packed_users(spark, f"{scratch}/users").collect()])[-1] == "tab\there \\t"


def test_unpack_recovers_packed_ratings(spark):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tessera.operators import movies as ops
    from tessera.sources.users_json import json_users_ingest

    entry = st.tuples(st.integers(0, 10**6), st.integers(0, 5), st.integers(0, 2**40))
    key = st.sampled_from(["movieid", "movieId", "id"])

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.lists(st.tuples(entry, key, st.booleans()), max_size=6), min_size=1, max_size=5))
    def check(users):
        lines = []
        for i, ratings in enumerate(users):
            movies = [
                [m, r, t] if as_list else {k: m, "rating": r, "timestamp": t}
                for (m, r, t), k, as_list in ratings
            ]
            lines.append(("f.json", i, json.dumps({"_id": i, "movies": movies})))
        df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
        users_df, _ = json_users_ingest(df, materialize=False)
        got = sorted(tuple(r) for r in ops.unpack_ratings(users_df).collect())
        want = sorted((str(i), str(m), r) for i, ratings in enumerate(users) for (m, r, _), _, _ in ratings)
        assert got == want

    check()


def test_titles_genres_and_thresholds(spark):
    from tessera.operators import movies as ops

    # Made-up catalogue rows: no year, two years, an unclosed group, trailing blanks,
    # NULL, empty and multiple genres with an empty item, repeated header rows.
    rows = [
        ("1", "Plain", "A|B", "", "x"),
        ("2", "Twice (1990) (2001)", "A||B", "", "x"),
        ("3", "Open (2005", None, "", "x"),
        ("4", "Blank (1999)  ", "", "", "x"),
        ("_id", "title", "genres", "release_note", "source_tag"),
        (None, "no id", "A", "", "x"),
        ("5", "Year (12345)", "C", "", "x"),
    ]
    movies = spark.createDataFrame(rows, "movie_id string, title string, genres string, release_note string, source_tag string")
    years = {r.movie_id: r.year for r in ops.movies_with_year(movies).collect()}
    assert years == {"1": None, "2": 2001, "3": None, "4": 1999, "5": None}
    genres = {r.genre: r.n_movies for r in ops.movies_per_genre(movies).collect()}
    assert genres == {"A": 2, "B": 2, "": 3, "C": 1}
    assert {r.year: r.n_movies for r in ops.movies_per_year(movies).collect()} == {2001: 1, 1999: 1}
    # Movie m19 has 19 ratings, m20 has 20; a broken triple is dropped.
    packed = "|".join(["19:5:1"] * 19 + ["20:3:1"] * 20 + ["7:x:1", "8:2"])
    users = spark.createDataFrame([("u", packed)], "user_id string, ratings string")
    ratings = ops.unpack_ratings(users)
    assert ratings.count() == 39
    assert [(r.movie_id, r.n_ratings) for r in ops.top_movies(ratings).collect()] == [("20", 20)]
    assert [r.movie_id for r in ops.top_movies(ratings, min_ratings=19).collect()] == ["19", "20"]


def test_user_files_read_from_disk(spark, scratch):
    import json
    import os

    from tessera.sources.users_json import json_users_ingest, read_user_lines

    # Made-up user files: one JSON-lines file with a blank line and a Python literal, and
    # one file holding a JSON array spread over lines.
    os.makedirs(f"{scratch}/users")
    with open(f"{scratch}/users/a.json", "w") as f:
        f.write(json.dumps({"_id": 1, "name": "A", "movies": [[5, 4, 9]]}) + "\n\n")
        f.write("{'_id': 2, 'name': None, 'movies': '7:3:1'}\r\n")
    with open(f"{scratch}/users/b.json", "w") as f:
        f.write('[\n{"_id": 3, "ratings": [{"id": 8, "rating": 2.5,\n"timestamp": 4}]}\n]\n')
    users, report = json_users_ingest(read_user_lines(spark, f"{scratch}/users"))
    got = sorted(tuple(r)[2:] for r in users.collect())
    assert got == [("1", "A", "", "", "", "5:4:9"), ("2", "", "", "", "", "7:3:1"), ("3", "", "", "", "", "8:2:4")]
    rep = sorted((os.path.basename(r.source_file), r.lines_read, r.written, r.skipped) for r in report.collect())
    assert rep == [("a.json", 3, 2, 1), ("b.json", None, 1, None)]


def test_long_lists_without_names_are_parsed_once(spark):
    # A made-up viewer whose 4,000 ratings are all plain lists.
    entries = [[k, k % 5, 9] for k in range(4000)]
    lines = spark.createDataFrame([("f", 1, json.dumps({"_id": 1, "movies": entries}))], "source_file string, line_no long, line string")
    start = time.monotonic()
    users, _ = json_users_ingest(lines)
    assert users.first().ratings == "|".join(f"{m}:{r}:{t}" for m, r, t in entries)
    assert time.monotonic() - start < 20

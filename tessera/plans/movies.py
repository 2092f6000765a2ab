"""Movie jobs over ``movies`` (tab file with repeated header rows) and ``viewer_lines``
(JSON user files, one row per line).

``viewer_json_convert`` turns the user files into packed tab-separated user rows, which
the rating reports unpack. ``movie_report_run`` runs the whole script. The ``*_SQL``
constants state the catalogue reports in DuckDB SQL; the rating reports depend on the
Python-literal rules of the converter, which SQL cannot state, and are tested against a
direct Python version instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import movies as ops
from tessera.operators import similarity
from tessera.plans.concurrent import output_row_counts, run_all
from tessera.session import fresh_path
from tessera.sources.delimited import delimited_scan, delimited_sink
from tessera.sources.tables import read_table
from tessera.sources.users_json import USER_COLUMNS, USER_SCHEMA, json_users_ingest

MOVIES_WITH_YEAR_SQL = r"""
SELECT movie_id, title, TRY_CAST(regexp_extract(title, '(?s)^.*\(([0-9]{4})\)', 1) AS INTEGER) AS year, genres
FROM movies WHERE movie_id IS NOT NULL AND movie_id <> '_id'"""

MOVIES_PER_YEAR_SQL = f"""
SELECT year, COUNT(*) AS n_movies FROM ({MOVIES_WITH_YEAR_SQL}) WHERE year > 0 GROUP BY year"""

MOVIES_PER_GENRE_SQL = f"""
SELECT genre, COUNT(*) AS n_movies
FROM (SELECT unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM ({MOVIES_WITH_YEAR_SQL}))
GROUP BY genre"""


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movies_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies without header rows, with the release year from the title."""
    return ops.movies_with_year(_movies(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of movies per release year."""
    return ops.movies_per_year(_movies(spark, data_dir))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of movies per pipe-separated genre item."""
    return ops.movies_per_genre(_movies(spark, data_dir))


#: How a value's backslashes, tabs and line ends are written, so that it stays one field.
ESCAPES = {"\\": "\\b", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _escaped(value: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def _unescaped(value: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return value


def convert_users(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Writes the users of the JSON lines as a headerless tab-separated file at
    ``out_path`` and returns the per-file report of lines read, written and skipped."""
    users, report = json_users_ingest(lines)
    delimited_sink(users.select(*[_escaped(F.col(c)).alias(c) for c in USER_COLUMNS]), out_path, sep="\t")
    return report


def read_packed_users(spark: SparkSession, path: str) -> DataFrame:
    """Packed user rows as written by ``convert_users``."""
    rows = delimited_scan(spark, path, USER_SCHEMA, sep="\t", trim=False)
    return rows.select(*[_unescaped(F.col(c)).alias(c) for c in USER_COLUMNS])


def _converted(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "users_packed")
    convert_users(spark, read_table(spark, data_dir, "viewer_lines"), path)
    return read_packed_users(spark, path)


def viewer_json_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts the JSON user files to packed user rows; returns them read back from the
    written tab-separated file."""
    return _converted(spark, data_dir)


def json_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user file: lines read, users written and lines skipped."""
    return json_users_ingest(read_table(spark, data_dir, "viewer_lines"), materialize=False)[1]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    users, _ = json_users_ingest(read_table(spark, data_dir, "viewer_lines"))
    return ops.unpack_ratings(users)


def unpack_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per packed rating of each converted user."""
    return _ratings(spark, data_dir)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per user."""
    return ops.user_rating_stats(_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per movie."""
    return ops.movie_rating_stats(_ratings(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str, min_ratings: int = 20, k: int = 50) -> DataFrame:
    """Best-rated movies among those with at least ``min_ratings`` ratings."""
    return ops.top_movies(_ratings(spark, data_dir), min_ratings, k)


def genre_ratings_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """How women and men rate each genre."""
    users, _ = json_users_ingest(read_table(spark, data_dir, "viewer_lines"))
    return ops.genre_ratings_by_gender(ops.unpack_ratings(users, "gender"), _movies(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """For each movie, the ``k`` movies rated most alike by common viewers."""
    return similarity.similar_movies(_ratings(spark, data_dir), k, min_common)


def movie_recommendation_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """From the viewers' files to ``k`` movies, with titles, that each viewer may like next."""
    return similarity.recommended_movies(_ratings(spark, data_dir), ops.movies_with_year(_movies(spark, data_dir)), k)


def run_movie_report(
    spark: SparkSession, movies: DataFrame, user_lines: DataFrame, out_dir: str
) -> dict[str, str]:
    """Converts the users, then stores movies per year and genre, rating statistics per
    user and movie, and the top 50, each as headerless tab-separated text under
    ``out_dir``. Returns the folder of each output by name.

    The packed users are written once and read back, so the rating outputs start from
    stored data rather than re-parsing the JSON for each output.
    """
    users_path = f"{out_dir}/users"
    convert_users(spark, user_lines, users_path)
    ratings = ops.unpack_ratings(read_packed_users(spark, users_path))
    outputs = {
        "movies_per_year": ops.movies_per_year(movies),
        "movies_per_genre": ops.movies_per_genre(movies),
        "user_rating_stats": ops.user_rating_stats(ratings),
        "movie_rating_stats": ops.movie_rating_stats(ratings),
        "top_movies": ops.top_movies(ratings),
    }
    paths = {name: f"{out_dir}/{name}" for name in outputs}
    run_all({name: (lambda df=df, p=paths[name]: delimited_sink(df, p, sep="\t")) for name, df in outputs.items()})
    return paths


def movie_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the whole movie script; one row per stored output with its row count."""
    out = out_dir or fresh_path(spark, "movie_report")
    paths = run_movie_report(spark, _movies(spark, data_dir), read_table(spark, data_dir, "viewer_lines"), out)
    return output_row_counts(spark, paths)

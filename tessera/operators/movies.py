"""Movie catalogue and rating statistics.

Ratings arrive packed per user as ``movie:rating:timestamp`` triples joined by ``|``;
``unpack_ratings`` explodes them into one row per rating. Statistics are ``count`` and
``avg`` per key, which Spark computes partially before the shuffle, so a handful of very
popular movies do not skew the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The last "(dddd)" group of a title: the greedy prefix pushes the match to the end.
YEAR_IN_TITLE = r"(?s)^.*\(([0-9]{4})\)"
TRIPLE = r"^([0-9]+):([0-9]+):([0-9]+)$"


def drop_header_rows(df: DataFrame, column: str = "movie_id", label: str = "_id") -> DataFrame:
    """Drops rows whose ``column`` is NULL or equals the header label, wherever they are
    (a header line repeats at each file-chunk boundary)."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(label)))


def movies_with_year(movies: DataFrame) -> DataFrame:
    """Movies without header rows; ``year`` is the last parenthesised four-digit group
    of the title, NULL if none."""
    year = F.regexp_extract(F.col("title"), YEAR_IN_TITLE, 1).try_cast("int")
    return drop_header_rows(movies).select("movie_id", "title", year.alias("year"), "genres")


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Movies per release year (years above 0)."""
    return (
        movies_with_year(movies)
        .where(F.col("year") > 0)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Movies per genre item: genres split on ``|``, every item counted (empty items
    included); NULL genres count as one item ``''``."""
    items = F.split(F.coalesce(F.col("genres"), F.lit("")), r"\|", -1)
    return (
        movies_with_year(movies)
        .select(F.explode(items).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def unpack_ratings(users: DataFrame, *also: str) -> DataFrame:
    """One row ``(user_id, movie_id, rating)`` per packed triple, with the columns ``also`` of
    its user; tokens that are not three ``:``-separated digit runs are dropped. Timestamps are
    discarded."""
    token = F.regexp_replace(F.col("token"), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return (
        users.select("user_id", *also, F.explode(F.split(F.coalesce(F.col("ratings"), F.lit("")), r"\|", -1)).alias("token"))
        .where(token.rlike(TRIPLE))
        .select(
            "user_id",
            F.regexp_extract(token, TRIPLE, 1).alias("movie_id"),
            F.regexp_extract(token, TRIPLE, 2).try_cast("int").alias("rating"),
            *also,
        )
    )


def _stats(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per user."""
    return _stats(ratings, "user_id")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per movie id."""
    return _stats(ratings, "movie_id")


def top_movies(ratings: DataFrame, min_ratings: int = 20, k: int = 50) -> DataFrame:
    """The ``k`` best-rated movies with at least ``min_ratings`` ratings: by mean, then
    count, both descending, then movie id."""
    return (
        movie_rating_stats(ratings)
        .where(F.col("n_ratings") >= F.lit(min_ratings))
        .orderBy(F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc())
        .limit(k)
    )


def genre_ratings_by_gender(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number and mean of the ratings of each genre by the viewers of each gender.

    ``ratings`` has the viewer's ``gender``. A rating counts once for every distinct genre of
    its movie, and not at all if the movie is unknown. Ratings are summed by movie and gender
    before they meet the genres, so a popular movie is one row a gender by then.
    """
    sums = ratings.groupBy("movie_id", "gender").agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    genres = movies_with_year(movies).select("movie_id", F.explode(F.split(F.coalesce("genres", F.lit("")), r"\|", -1)).alias("genre")).distinct()
    found = sums.join(genres, "movie_id").groupBy("genre", "gender")
    return found.agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("rated")).alias("avg_rating"))

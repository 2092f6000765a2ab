"""Similar and recommended movies, and ratings by genre, against plain Python."""

import random
from collections import defaultdict
from math import sqrt

import pytest

from tessera.operators import movies as movie_ops
from tessera.plans import movies as plans

RATINGS = "user_id string, movie_id string, rating int"


def means(rows):
    given = defaultdict(list)
    for user, movie, rating, *_ in rows:
        if rating is not None:
            given[user, movie].append(rating)
    by_user = defaultdict(dict)
    for (user, movie), values in given.items():
        by_user[user][movie] = sum(values) / len(values)
    return by_user


def brute_similar(rows, k=10, min_common=5):
    by_user, dots, common, squares = means(rows), defaultdict(float), defaultdict(int), defaultdict(float)
    for mine in by_user.values():
        for a, x in mine.items():
            squares[a] += x * x
            for b, y in mine.items():
                if a != b:
                    dots[a, b] += x * y
                    common[a, b] += 1
    near = defaultdict(list)
    for (a, b), n in common.items():
        if n >= min_common and squares[a] * squares[b]:
            near[a].append((dots[a, b] / (sqrt(squares[a]) * sqrt(squares[b])), b, n))
    return {(a, i + 1): (b, n, s) for a, all_ in near.items() for i, (s, b, n) in enumerate(sorted(all_, key=lambda p: (-round(p[0], 6), p[1]))[:k])}


def brute_recommended(rows, k=10):
    near = defaultdict(list)
    for (a, _), (b, _, s) in brute_similar(rows).items():
        near[a].append((b, s))
    out = {}
    for user, mine in means(rows).items():
        scores = defaultdict(float)
        for a, x in mine.items():
            for b, s in near[a]:
                if b not in mine:
                    scores[b] += s * x
        for i, (b, s) in enumerate(sorted(scores.items(), key=lambda p: (-round(p[1], 6), p[0]))[:k]):
            out[user, i + 1] = (b, s)
    return out


def sample(rng):
    rows = [("keen", f"{m}", rng.randint(0, 5)) for m in range(200)]
    for u in range(60):
        rows += [(f"u{u}", str(int(rng.random() ** 2 * 200)), rng.randint(0, 5)) for _ in range(rng.randint(0, 60))]
    # Equal ratings tie; a movie rated 0 throughout has no norm; one rating can't be read.
    rows += [(f"t{u}", m, r) for u in range(6) for m, r in (("x1", 3), ("x10", 3), ("x2", 3), ("zero", 0))]
    return [*rows, ("u1", "5", None), ("u2", "none", None)]


def check_similar(got, want):
    got = {(r.movie_id, r.rank): (r.other_movie_id, r.n_common, r.similarity) for r in got}
    assert got.keys() == want.keys()
    for key, (other, n, score) in want.items():
        assert got[key][:2] == (other, n) and got[key][2] == pytest.approx(score), key


def test_genres_by_gender(spark):
    ratings = [("u", "1", 4, "Female"), ("u", "1", 4, "Female"), ("v", "1", 1, ""), ("v", "2", 3, "Male"), ("v", "9", 5, "Male"), ("w", "3", 2, "Male")]
    movies = [("1", "A (2000)", "Drama|Drama|Noir"), ("1", "A (2000)", "Drama|Drama|Noir"), ("2", "B", None), ("3", "C", "Drama|"), ("_id", "title", "genres")]
    got = movie_ops.genre_ratings_by_gender(
        spark.createDataFrame(ratings, RATINGS + ", gender string"),
        spark.createDataFrame(movies, "movie_id string, title string, genres string"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("Drama", "Female", 2, 4.0), ("Noir", "Female", 2, 4.0), ("Drama", "", 1, 1.0), ("Noir", "", 1, 1.0),
        ("Drama", "Male", 1, 2.0), ("", "Male", 2, 2.5),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = [tuple(r) for r in plans.unpack_ratings(spark, data).collect()]
    check_similar(plans.similar_movies(spark, data).collect(), brute_similar(rows))
    got = {(r.user_id, r.rank): r.movie_id for r in plans.movie_recommendation_run(spark, data).collect()}
    assert got == {key: movie for key, (movie, _) in brute_recommended(rows).items()}
    total = sum(r.n_ratings for r in plans.genre_ratings_by_gender(spark, data).collect())
    assert total > 0

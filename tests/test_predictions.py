"""Predictions beat each movie's mean on held-out ratings and never fail."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans.predictions import predict, predict_ratings, recommend, recommend_movies
from tests.oracle import rows_of

FACTS = "user_id int, movie_id int, rating float"


def test_new_users_and_movies_are_average(spark):
    # Made-up ratings.
    known = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (1, 2, 1.0)], FACTS)
    wanted = spark.createDataFrame([(9, 9), (9, 1), (9, 2)], "user_id int, movie_id int")
    got = {m: p for _, m, p in rows_of(predict(known, wanted))}
    assert got[2] < got[9] < got[1] and abs(got[9] - 11 / 3) < 1e-6
    assert {r[2] for r in rows_of(predict(known.limit(0), wanted))} == {2.5}


def test_error_is_below_that_of_movie_means(spark, sf01):
    got = predict_ratings(spark, sf01).toPandas()
    assert len(got) > 1000 and got.predicted_rating.between(0, 5).all()
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet").where("batch_no < 24 AND rating BETWEEN 0 AND 5")
    earlier = ratings.dropna().dropDuplicates(["userId", "movieId", "timestamp"])
    means = dict(rows_of(earlier.groupBy("movieId").agg(F.avg("rating"))))
    overall = earlier.agg(F.avg("rating")).first()[0]
    plain = got.movie_id.map(means).fillna(overall)
    assert ((got.predicted_rating - got.rating) ** 2).mean() < ((plain - got.rating) ** 2).mean()


def test_recommendations_are_new_and_complete(spark):
    # Made-up ratings: movie 9 is not in the catalog, movie 4 has no ratings.
    facts = spark.createDataFrame([(1, 1, 5.0), (1, 9, 4.0), (2, 2, 1.0), (2, 3, None), (3, 1, None)], FACTS)
    catalog = spark.createDataFrame([(1,), (2,), (3,), (4,)], "movie_id int")
    got = sorted((u, r, m) for u, r, m, _ in rows_of(recommend(facts, catalog).select("user_id", "rank", "movie_id", "predicted_rating")))
    assert got == [(1, 1, 3), (1, 2, 4), (1, 3, 2), (2, 1, 1), (2, 2, 4)]


def test_every_user_gets_the_highest_predictions(spark, sf001):
    got = recommend_movies(spark, sf001).toPandas().sort_values(["user_id", "rank"])
    assert not got.duplicated(["user_id", "movie_id"]).any() and got.predicted_rating.between(0, 5).all()
    assert (got.groupby("user_id")["predicted_rating"].diff().dropna() <= 1e-12).all()
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").dropna(subset=["userId", "movieId", "timestamp"])
    seen = set(map(tuple, ratings.select("userId", "movieId").distinct().collect()))
    assert not seen & set(zip(got.user_id, got.movie_id))


def test_users_who_saw_the_best_movies_get_the_next_ones(spark):
    # Made-up ratings: movie 1 is rated best, 30 worst; user 1 has seen 1 to 12, 14 and 29.
    seen = [*range(1, 13), 14, 29]
    rows = [(100 + u, m, 5.0 - m / 10) for m in range(1, 31) for u in range(3)] + [(1, m, 3.0) for m in seen] + [(2, 30, 3.0)]
    facts = spark.createDataFrame(rows, FACTS)
    catalog = spark.range(1, 31).selectExpr("CAST(id AS int) AS movie_id")
    got = recommend(facts, catalog, limit=5).where("user_id < 100").select("user_id", "rank", "movie_id")
    assert sorted(rows_of(got)) == [*zip([1] * 5, range(1, 6), [13, 15, 16, 17, 18]), *zip([2] * 5, range(1, 6), range(1, 6))]

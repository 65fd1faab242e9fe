"""Small hand-made delivery tables written as Parquet for golden tests.

Every row here is invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelhouse.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA

# Two deliveries: a repeated movie id, a shared title, an unrated movie, a
# duplicate rating key, a repeat rating, an unknown movie, both range
# bounds, midnight, and a rounding half (Comedy, 4.125).
MOVIES_B1 = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (1996)", "Comedy"),
    (3, "Alpha (1995)", "Drama"),
    (4, "Gamma (1997)", "(no genres listed)"),
    (5, "Unrated (1998)", "Drama"),
    (2, "Beta, The (1996)", "Comedy|Drama"),
]
RATINGS_B1 = [
    (1, 1, 5.0, 86399),
    (2, 1, 4.0, 86400),
    (1, 2, 3.0, 86400),
    (1, 2, 1.0, 86400),
    (1, 2, 4.5, 172800),
    (3, 3, 2.0, 172800),
    (3, 4, 0.0, 172801),
    (4, 99, 5.0, 172802),
]
MOVIES_B2 = [(3, "Delta (1995)", "Drama")]
RATINGS_B2 = [(1, 1, 1.0, 86399), (5, 1, 3.0, 86401), (5, 3, 4.0, 259200)]


def delivery_rows(batches):
    """Attach batch_no and a running line_no to lists of rows per delivery."""
    out, line = [], 0
    for batch_no, rows in enumerate(batches, start=1):
        for r in rows:
            line += 1
            out.append((*r, batch_no, line))
    return out


def write_tables(spark: SparkSession, folder: str, ratings_batches, movies_batches) -> str:
    ratings = delivery_rows(ratings_batches)
    movies = delivery_rows(movies_batches)
    spark.createDataFrame(ratings, RATINGS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame(movies, MOVIES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/movies.parquet")
    return folder

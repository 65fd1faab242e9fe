"""The first row per key is picked without memory that grows with the rows a task reads."""

from __future__ import annotations

from reelhouse.operators.conflicts import first_per_key, last_per_key
from reelhouse.plans.insights import rating_distribution


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_shuffled_once_and_never_gathered_before(spark):
    rows = [(1, 5.0, 2, 1), (1, None, 1, 9), (1, None, 1, 9), (2, 3.0, 1, 10)]
    df = spark.createDataFrame(rows, "k bigint, rating double, batch_no int, line_no bigint")
    first, last = first_per_key(df, ["k"], ["rating"]), last_per_key(df, ["k"], ["rating"])
    assert sorted(map(tuple, first.collect())) == [(1, 1, 9, None), (2, 1, 10, 3.0)]
    assert sorted(map(tuple, last.collect())) == [(1, 2, 1, 5.0), (2, 1, 10, 3.0)]
    plan = plan_of(first_per_key(df, ["k"], ["rating"]))
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_rating_distribution_reads_ratings_once(spark, sf001):
    assert plan_of(rating_distribution(spark, sf001)).count("FileScan parquet") == 1

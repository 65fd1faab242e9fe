"""User activity, rating distribution and late ratings against pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from reelhouse.plans import insights
from tests.fixtures import write_tables
from tests.oracle import rows_of, same_rows, sql_rows


@pytest.fixture(scope="module")
def facts_pd(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").toPandas()
    ratings = ratings.dropna(subset=["userId", "movieId", "timestamp"])
    ratings = ratings.sort_values(["batch_no", "line_no"]).drop_duplicates(["userId", "movieId", "timestamp"])
    ratings["day"] = pd.to_datetime(ratings["timestamp"] // 86400, unit="D").dt.date
    ratings["rating"] = ratings["rating"].astype("float32").astype("float64")
    return ratings


def test_user_activity(spark, sf001, facts_pd):
    got = {r[0]: r for r in rows_of(insights.user_activity_summary(spark, sf001))}
    grouped = facts_pd.groupby("userId")
    assert len(got) == grouped.ngroups
    for user, g in grouped:
        row = got[int(user)]
        assert row[1] == len(g) and row[2] == g["movieId"].nunique()
        assert row[3] == g["day"].min() and row[4] == g["day"].max()


def test_rating_distribution(spark, sf001, facts_pd):
    rows = rows_of(insights.rating_distribution(spark, sf001))
    overall = {r[1]: r[2] for r in rows if r[0] is None}
    expected = facts_pd["rating"].value_counts(dropna=False)
    assert sum(overall.values()) == len(facts_pd)
    for value, n in expected.items():
        key = None if pd.isna(value) else round(float(value), 9)
        assert overall[key] == n
    for b in {r[0] for r in rows if r[0] is not None}:
        shares = [r[3] for r in rows if r[0] == b]
        assert abs(sum(shares) - 1.0) < 1e-6  # shares come back rounded to 9 places


def test_late_ratings(spark, sf001, facts_pd):
    rows = rows_of(insights.late_ratings_by_delivery(spark, sf001))
    covered = None
    for b, new, late, reopened, earliest in rows:
        g = facts_pd[facts_pd["batch_no"] == b]
        assert new == len(g)
        late_rows = g[g["day"] < covered] if covered is not None else g.iloc[0:0]
        assert late == len(late_rows) and reopened == late_rows["day"].nunique()
        assert earliest == (late_rows["day"].min() if len(late_rows) else None)
        latest = g["day"].max()
        covered = latest if covered is None else max(covered, latest)


def test_catalog_quality_counts_made_up_rows(spark, scratch):
    from tests.fixtures import write_tables

    # Made-up catalog rows with the usual defects.
    movies = [[
        (1, "Good (1990)", "Action|Drama"),
        (2, None, None),
        (3, "", ""),
        (4, "NA", "Action||Drama"),
        (5, "x" * 1001, " Comedy"),
        (6, "Fine (1991)", "comedy|Drama|"),
    ]]
    src = write_tables(spark, scratch, [[(1, 1, 4.0, 10)]], movies)
    row = rows_of(insights.catalog_quality(spark, src))[0]
    assert row == (1, 6, 1, 1, 1, 1, 2, 2, 2)


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_user_retention_matches_sql(spark, request, table):
    source = request.getfixturevalue(table)
    rows = rows_of(insights.user_retention(spark, source))
    assert rows and same_rows(rows, sql_rows(source, insights.USER_RETENTION_SQL))

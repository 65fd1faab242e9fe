"""Quality gate, quarantine (against a brute-force version), approximate
daily users, and plan shape."""

from __future__ import annotations

import pytest

from reelhouse.operators.quality import DataQualityError, quarantine_ratings
from reelhouse.plans import checks, daily, rankings
from reelhouse.schemas import RATINGS_SCHEMA
from tests.fixtures import write_tables
from tests.oracle import rows_of


def brute_force_quarantine(rows):
    """Row by row in delivery order, the first failing reason of each row."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r[4], r[5])):
        user, movie, rating, ts = r[0], r[1], r[2], r[3]
        key = (user, movie, ts)
        if None in key:
            out.append((*r, "missing_key"))
            continue
        first = key not in seen
        seen.add(key)
        if rating is None or rating != rating or not (0 <= rating <= 5):
            out.append((*r, "bad_rating"))
        elif not first:
            out.append((*r, "duplicate_key"))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_quarantine_matches_brute_force(spark, data_root, which):
    ratings = spark.read.parquet(f"{data_root}/{which}/ratings.parquet")
    quarantined, clean = quarantine_ratings(ratings)
    rows = [tuple(r) for r in ratings.collect()]
    expected = brute_force_quarantine(rows)
    assert sorted(rows_of(quarantined), key=repr) == sorted(expected, key=repr)
    assert len(rows) == quarantined.count() + clean.count()
    keys = clean.select("userId", "movieId", "timestamp")
    assert keys.count() == keys.distinct().count()


def test_quarantine_edge_rows(spark):
    # Made-up rows: identical copies, a bad first row, a missing key, bounds.
    rows = [
        (1, 1, 4.0, 10, 1, 1), (1, 1, 4.0, 10, 1, 1), (1, 1, 2.0, 10, 2, 5),
        (2, 1, 5.5, 10, 1, 2), (2, 1, 3.0, 10, 1, 3),
        (None, 1, 3.0, 10, 1, 4), (3, 1, 0.0, 10, 1, 6), (3, 2, 5.0, 10, 1, 7), (3, 3, None, 10, 1, 8),
    ]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    quarantined, _ = quarantine_ratings(df)
    assert sorted(rows_of(quarantined), key=repr) == sorted(brute_force_quarantine(rows), key=repr)


def test_validation_reports_all_then_raises_first(spark, scratch):
    # Made-up rows: a rating out of range and a repeated key.
    src = write_tables(
        spark, scratch, [[(1, 1, 4.0, 10), (1, 1, 6.0, 10)]], [[(1, "A (1990)", "Drama"), (None, None, "x")]]
    )
    counts = [("rating_range", 1), ("rating_keys_not_null", 0), ("rating_duplicates", 1), ("movie_id_not_null", 1), ("movie_title_not_null", 1)]
    assert rows_of(checks.validate_raw_zone(spark, src)) == [(name, n, n == 0) for name, n in counts]
    with pytest.raises(DataQualityError) as err:
        checks.validate_raw_zone(spark, src, stop=True)
    assert err.value.failed == "rating_range"
    assert err.value.report == [(name, n, n == 0) for name, n in counts]


def test_required_columns_and_inputs(spark, sf001, scratch):
    assert rows_of(checks.check_required_columns(spark, sf001)) == [("ratings", (), True), ("movies", (), True)]
    # An incomplete delivery, made up for the test: no genres, and a misspelt userId.
    spark.createDataFrame([(1, "One")], "movieId bigint, title string").write.parquet(f"{scratch}/part/movies.parquet")
    spark.createDataFrame([(1, 1, 4.0, 9)], "userid bigint, movieId bigint, rating double, timestamp bigint").write.parquet(
        f"{scratch}/part/ratings.parquet"
    )
    incomplete = rows_of(checks.check_required_columns(spark, f"{scratch}/part"))
    assert incomplete == [("ratings", ("userId",), False), ("movies", ("genres",), False)]
    present = dict((s, p) for s, _, p in rows_of(checks.check_inputs_exist(spark, sf001)))
    assert all(present.values())
    missing = dict((s, p) for s, _, p in rows_of(checks.check_inputs_exist(spark, scratch)))
    assert not any(missing.values())


def test_approx_users_within_five_percent(spark, sf001):
    exact = {r[0]: r for r in rows_of(daily.daily_metrics(spark, sf001))}
    approx = rows_of(daily.approx_daily_active_users(spark, sf001))
    assert len(approx) == len(exact)
    for day, cnt, est in approx:
        assert cnt == exact[day][1]
        assert est >= 1 and abs(est - exact[day][2]) <= 0.05 * exact[day][2]
    assert approx == rows_of(daily.approx_daily_active_users(spark, sf001))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_push_down_and_stay_in_the_jvm(spark, sf001):
    top = rankings.top_movies(spark, sf001, since="2020-01-01")
    plan = top._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(timestamp,1577836800)" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:bigint,batch_no:int,line_no:bigint>" in plan
    titles = rankings.top_titles(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<movieId:bigint,title:string,batch_no:int,line_no:bigint>" in titles


def test_quarantine_job_writes_both_tables(spark, odd_dir, scratch):
    from reelhouse.plans.deliveries import quarantine_bad_ratings
    from reelhouse.sources.table_store import TableStore

    got = rows_of(quarantine_bad_ratings(spark, odd_dir, output_dir=f"{scratch}/q"))
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/ratings.parquet").collect()]
    assert sorted(got, key=repr) == sorted(brute_force_quarantine(rows), key=repr)
    clean = TableStore(spark, f"{scratch}/q").read("clean_ratings", RATINGS_SCHEMA)
    assert clean.count() + len(got) == len(rows)

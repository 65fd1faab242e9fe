"""Star-schema loads: golden two-delivery fixture, strictness, idempotence,
recovery after a stop, and laws between the per-delivery views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import deliveries, pipeline, warehouse
from reelhouse.plans.sql_views import FACTS_VIEW_SQL
from reelhouse.plans.warehouse import LoadRejected, Warehouse
from tests.fixtures import MOVIES_B1, MOVIES_B2, RATINGS_B1, RATINGS_B2, write_tables
from tests.oracle import rows_of, same_rows, sql_rows


@pytest.fixture(scope="module")
def b12(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("w12")), [RATINGS_B1, RATINGS_B2], [MOVIES_B1, MOVIES_B2])


def _sizes(wh: Warehouse):
    return tuple(wh.read(t).count() for t in ("dim_movie", "dim_user", "fact_rating"))


def test_two_batches_load_incrementally(spark, b12, scratch):
    root = f"{scratch}/wh"
    wh = Warehouse.at(spark, root)
    ratings = spark.read.parquet(f"{b12}/ratings.parquet")
    movies = spark.read.parquet(f"{b12}/movies.parquet")
    warehouse.load_with_quarantine_into(wh, ratings.where("batch_no = 1"), movies.where("batch_no = 1"))
    assert _sizes(Warehouse.at(spark, root)) == (5, 4, 7)
    warehouse.load_delivery(wh, ratings.where("batch_no = 2"), movies.where("batch_no = 2"))
    after = Warehouse.at(spark, root)
    assert _sizes(after) == (5, 5, 9)
    titles = dict(rows_of(after.read("dim_movie").select("movie_id", "title")))
    assert titles[3] == "Delta (1995)"
    kept = rows_of(after.read("fact_rating").where("user_id = 1 AND movie_id = 1").select("rating"))
    assert kept == [(5.0,)]
    # Replaying a delivery changes nothing.
    warehouse.load_delivery(after, ratings.where("batch_no = 2"), movies.where("batch_no = 2"))
    assert _sizes(Warehouse.at(spark, root)) == (5, 5, 9)


def test_daily_refresh_off_keeps_first_table(spark, b12, scratch):
    root = f"{scratch}/wh"
    wh = Warehouse.at(spark, root)
    ratings = spark.read.parquet(f"{b12}/ratings.parquet")
    movies = spark.read.parquet(f"{b12}/movies.parquet")
    warehouse.load_with_quarantine_into(wh, ratings.where("batch_no = 1"), movies.where("batch_no = 1"))
    first = rows_of(warehouse.materialize_daily(wh))
    warehouse.load_delivery(wh, ratings.where("batch_no = 2"), movies.where("batch_no = 2"))
    assert rows_of(warehouse.materialize_daily(Warehouse.at(spark, root), refresh=False)) == first
    refreshed = rows_of(warehouse.materialize_daily(Warehouse.at(spark, root), refresh=True).orderBy("rating_date"))
    assert refreshed[1] == (dt.date(1970, 1, 2), 3, 3, 3.333)
    assert refreshed[3] == (dt.date(1970, 1, 4), 1, 1, 4.0)


def test_strict_load_leaves_out_whole_deliveries(spark, scratch):
    # Made-up deliveries: the second lacks a user id, the third a movie id, the fourth corrects both.
    ratings = [[(1, 1, 4.0, 10)], [(None, 1, 3.0, 11), (2, 1, 3.0, 11)], [(3, 1, 2.0, 12)], [(1, 1, 1.0, 10), (4, 9, 5.0, 86400)]]
    movies = [[(1, "A (1990)", "Drama")], [(2, "B (1990)", "Drama")], [(3, "C (1990)", "Drama"), (None, "D (1990)", "Drama")], []]
    src = write_tables(spark, f"{scratch}/src", ratings, movies)
    root = f"{scratch}/wh"
    for _ in range(2):  # a rerun changes nothing
        facts = rows_of(warehouse.load_star_schema(spark, src, warehouse_dir=root))
        assert sorted(facts) == [(1, 1, 4.0, 10, dt.date(1970, 1, 1)), (4, 9, 5.0, 86400, dt.date(1970, 1, 2))]
        wh = Warehouse.at(spark, root)
        assert sorted(rows_of(wh.read("dim_user"))) == [(1,), (4,)]
        assert rows_of(wh.read("dim_movie")) == [(1, "A (1990)", "Drama")]
        found = rows_of(wh.read("delivery_checks").drop("version"))
        assert sorted(found) == [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 0)]
    daily = pipeline.run_pipeline(spark, src, warehouse_dir=f"{scratch}/all", skip_validate=True)
    assert rows_of(daily) == [(dt.date(1970, 1, 1), 1, 1, 4.0), (dt.date(1970, 1, 2), 1, 1, 5.0)]

    # Delivery 2 arrives again, complete: it loads, and its check is replaced.
    again = write_tables(spark, f"{scratch}/again", [[], [(2, 1, 3.0, 11)]], [[], [(2, "B (1990)", "Drama")]])
    rejected = warehouse.load_whole_deliveries(wh, *[spark.read.parquet(f"{again}/{t}.parquet") for t in ("ratings", "movies")])
    assert rows_of(rejected) == []
    assert sorted(rows_of(wh.read("fact_rating").select("user_id"))) == [(1,), (2,), (4,)]
    assert wh.read("delivery_checks").where(warehouse.IS_REJECTED).select("batch_no").collect() == [(3,)]


def test_next_delivery_with_a_missing_key_changes_nothing(spark, b12, scratch):
    wh = Warehouse.at(spark, f"{scratch}/wh")
    ratings, movies = (spark.read.parquet(f"{b12}/{t}.parquet") for t in ("ratings", "movies"))
    warehouse.load_delivery(wh, ratings.where("batch_no = 1"), movies.where("batch_no = 1"))
    before = {t: wh.store.segments(t) for t in warehouse.SCHEMAS}
    with pytest.raises(LoadRejected):
        warehouse.load_delivery(wh, ratings.where("batch_no = 2"), movies.withColumn("movieId", F.lit(None).cast("bigint")))
    assert before == {t: Warehouse.at(spark, f"{scratch}/wh").store.segments(t) for t in warehouse.SCHEMAS}


def test_id_overflow_fails_the_load(spark, scratch):
    # Made-up rows: one user id needs 64 bits; another such row lacks its time, so it is only set aside.
    large = 3_000_000_000
    src = write_tables(spark, f"{scratch}/src", [[(large, 1, 4.0, 10)], [(None, 1, 4.0, 10)]], [[(1, "A (1990)", "Drama")]])
    for load in (warehouse.load_with_quarantine, warehouse.load_star_schema):
        root = f"{scratch}/{load.__name__}"
        with pytest.raises(LoadRejected, match="userId does not fit in 32 bits: 3000000000"):
            load(spark, src, warehouse_dir=root)
        assert not Warehouse.at(spark, root).store.exists("fact_rating")
    src = write_tables(spark, f"{scratch}/aside", [[(large, 1, 4.0, None), (1, 1, 4.0, 10)]], [[(1, "A (1990)", "Drama")]])
    assert warehouse.load_with_quarantine(spark, src, warehouse_dir=f"{scratch}/kept").count() == 1
    assert Warehouse.at(spark, f"{scratch}/kept").read("quarantine_ratings").count() == 1


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_quarantine_load_matches_facts_sql(spark, data_root, which):
    source = f"{data_root}/{which}"
    facts = rows_of(warehouse.load_with_quarantine(spark, source))
    assert same_rows(facts, sql_rows(source, f"WITH {FACTS_VIEW_SQL} SELECT * FROM facts"))


def test_rerun_changes_nothing(spark, sf001, scratch):
    root = f"{scratch}/wh"
    first = rows_of(warehouse.load_with_quarantine(spark, sf001, warehouse_dir=root))
    wh = Warehouse.at(spark, root)
    counts = {t: wh.read(t).count() for t in warehouse.SCHEMAS if wh.store.exists(t)}
    again = rows_of(warehouse.load_with_quarantine(spark, sf001, warehouse_dir=root))
    wh2 = Warehouse.at(spark, root)
    assert same_rows(first, again)
    assert counts == {t: wh2.read(t).count() for t in counts}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_strict_load_and_all_stages(spark, data_root, which):
    source = f"{data_root}/{which}"
    facts = rows_of(warehouse.load_star_schema(spark, source))
    assert same_rows(facts, sql_rows(source, warehouse.LOAD_STAR_SCHEMA_SQL))
    assert rows_of(pipeline.run_all_stages(spark, source)) == sql_rows(source, pipeline.RUN_ALL_STAGES_SQL)


def test_next_delivery_equals_full_load(spark, sf001):
    full = rows_of(warehouse.load_with_quarantine(spark, sf001))
    assert same_rows(rows_of(warehouse.load_next_delivery(spark, sf001, batch=24)), full)


def test_replay_and_summary_agree_with_full_load(spark, sf001):
    replay = rows_of(deliveries.replay_deliveries(spark, sf001))
    summary = rows_of(deliveries.delivery_load_summary(spark, sf001))
    full = warehouse.load_with_quarantine(spark, sf001).count()
    facts_after = [r[1] for r in replay]
    assert facts_after == sorted(facts_after) and facts_after[-1] == full
    assert sum(r[3] for r in summary) == full
    running = 0
    for (b, facts, users, movies_n), s in zip(replay, summary):
        running += s[3]
        assert s[0] == b and facts == running
        assert s[4] == s[1] - s[2] - s[3]


def test_drift_and_refresh_match_rebuilt_table(spark, sf001):
    from reelhouse.plans.daily import daily_metrics

    refreshed = rows_of(deliveries.refresh_daily_metrics_for_delivery(spark, sf001, batch=24))
    assert refreshed == rows_of(daily_metrics(spark, sf001))
    drift = rows_of(deliveries.daily_metrics_drift(spark, sf001, batch=24))
    fresh = {r[0]: r for r in refreshed}
    assert drift, "delivery 24 carries late ratings, so some days drift"
    for day, _, fresh_cnt, _, fresh_users, _, fresh_avg in drift:
        assert fresh[day][1:] == (fresh_cnt, fresh_users, fresh_avg)


def test_layout_keeps_rows_and_partitions_by_year(spark, sf001, scratch):
    root = f"{scratch}/wh"
    laid = warehouse.layout_fact_rating(spark, sf001, warehouse_dir=root)
    facts = Warehouse.at(spark, root).read("fact_rating")
    assert same_rows(rows_of(laid.drop("rating_year")), rows_of(facts))
    assert laid.where(F.year("rating_date") != F.col("rating_year")).count() == 0
    plan = laid.where(F.col("rating_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(rating_year" in plan


def test_daily_since_and_latest_rows(spark, sf001):
    all_rows = rows_of(deliveries.daily_metrics_since(spark, sf001, since=""))
    since = rows_of(deliveries.daily_metrics_since(spark, sf001, since="2020-01-01"))
    assert since == [r for r in all_rows if r[0] >= dt.date(2020, 1, 1)]
    assert rows_of(deliveries.latest_daily_rows(spark, sf001)) == all_rows[-20:]
    with pytest.raises(ValueError):
        deliveries.daily_metrics_since(spark, sf001, since="yesterday")


def test_command_line_runs_stages(spark, sf001, scratch):
    from reelhouse.__main__ import main

    root = f"{scratch}/cli"
    assert main(["--source", sf001, "--warehouse", root, "--batch", "6", "--skip-validate", "--show", "1"]) == 0
    assert main(["--source", sf001, "--warehouse", root, "--only", "admin", "--show", "1"]) == 0
    wh = Warehouse.at(spark, f"{root}/warehouse")
    assert wh.read("fact_rating").count() > 0 and wh.read("daily_metrics").count() > 0


def test_broadcast_and_shuffle_paths_agree(spark, sf001, scratch):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").where("userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL")
    results = []
    for limit in (0, 10**9):
        wh = Warehouse.at(spark, f"{scratch}/wh{limit}")
        wh.init()
        wh.store.commit(warehouse.stage_facts(wh, ratings.where("batch_no < 20")))
        staged = warehouse.stage_facts(wh, ratings.where("batch_no >= 20"), broadcast_limit=limit)[0]
        results.append(rows_of(spark.read.parquet(staged.segment)))
    assert same_rows(results[0], results[1]) and results[0]


def test_layout_files_are_sorted_by_date_then_movie(spark, sf01, scratch):
    import glob

    import pyarrow.parquet as pq

    root = f"{scratch}/wh"
    warehouse.layout_fact_rating(spark, sf01, warehouse_dir=root)
    segment = Warehouse.at(spark, root).store.segments("fact_rating")[0]
    files = glob.glob(f"{segment.replace('file:', '')}/rating_year=*/*.parquet")
    assert files
    for path in files:
        year = int(path.split("rating_year=")[1].split("/")[0])
        table = pq.read_table(path, columns=["rating_date", "movie_id"]).to_pylist()
        keys = [(r["rating_date"], r["movie_id"]) for r in table]
        assert keys == sorted(keys)
        assert all(r["rating_date"].year == year for r in table)

"""Daily rating activity computed from the fact table alone.

Facts of movies missing from the catalog count here, unlike in rankings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import rating_date
from reelhouse.operators.aggregates import approx_daily_metrics, daily_metrics as daily_from_facts
from reelhouse.operators.conform import build_facts, complete_ratings
from reelhouse.plans.sql_views import FACTS_VIEW_SQL, round_sql
from reelhouse.sources.tables import read_ratings


def daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day with facts: ratings_cnt, users_active (exact), avg_rating.

    Rows come in ascending date order.
    """
    facts = build_facts(read_ratings(spark, source_dir))
    return daily_from_facts(facts).orderBy("rating_date")


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: exact fact count and an estimated distinct-user count.

    One aggregation level instead of two: the distinct users come from a
    mergeable sketch, which avoids the (day, user) shuffle of the exact form.
    """
    facts = build_facts(read_ratings(spark, source_dir))
    return approx_daily_metrics(facts).orderBy("rating_date")


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day with facts: exact distinct users of the day, and of the 7 and 30 days ending with it.

    A user counts from each active day on for 7 or 30 days, or until the next
    active day, where counting starts anew. So each (user, day) adds one to the
    days from here on and takes it back later, and a running sum over the
    calendar gives every window without looking at a user twice.
    """
    ratings = complete_ratings(read_ratings(spark, source_dir))
    active = ratings.select("userId", rating_date("timestamp").alias("rating_date")).distinct()
    following = F.lead("rating_date").over(Window.partitionBy("userId").orderBy("rating_date"))

    def leaves(days: int) -> Column:
        return F.least(F.date_add("rating_date", days), "_next")

    def step(day: Column, in_1d: int, in_7d: int, in_30d: int) -> Column:
        return F.struct(day.alias("rating_date"), *[F.lit(n).alias(c) for n, c in ((in_1d, "u1"), (in_7d, "u7"), (in_30d, "u30"))])

    steps = F.array(step(F.col("rating_date"), 1, 1, 1), step(leaves(7), 0, -1, 0), step(leaves(30), 0, 0, -1))
    changes = active.withColumn("_next", following).select(F.inline(steps))
    per_day = changes.groupBy("rating_date").agg(*[F.sum(c).alias(c) for c in ("u1", "u7", "u30")])
    so_far = Window.orderBy("rating_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return per_day.select(
        "rating_date",
        F.col("u1").alias("users_1d"),
        F.sum("u7").over(so_far).alias("users_7d"),
        F.sum("u30").over(so_far).alias("users_30d"),
    ).where("users_1d > 0")


# Distinct users of each day and of the windows ending with it.
ROLLING_ACTIVE_USERS_SQL = f"""WITH {FACTS_VIEW_SQL},
days AS (SELECT DISTINCT rating_date, user_id FROM facts)
SELECT d.rating_date, count(DISTINCT CASE WHEN u.rating_date = d.rating_date THEN u.user_id END) AS users_1d,
       count(DISTINCT CASE WHEN u.rating_date > d.rating_date - 7 THEN u.user_id END) AS users_7d,
       count(DISTINCT u.user_id) AS users_30d
FROM (SELECT DISTINCT rating_date FROM days) d JOIN days u
  ON u.rating_date BETWEEN d.rating_date - 29 AND d.rating_date
GROUP BY d.rating_date"""

# Daily metrics over the facts view, in date order.
DAILY_METRICS_SQL = f"""WITH {FACTS_VIEW_SQL}
SELECT rating_date, CAST(count(*) AS INT) AS ratings_cnt,
       CAST(count(DISTINCT user_id) AS INT) AS users_active,
       {round_sql('avg(rating)', 3)} AS avg_rating
FROM facts GROUP BY rating_date ORDER BY rating_date"""

"""Reference SQL (DuckDB dialect) for the derived views every report uses.

These are plain statements of what the jobs compute, used by the tests as
an independent check; the jobs themselves run on Spark. Tables are
queried by their delivery names (``ratings``, ``movies`` ...).
"""

# Facts: first complete-key ratings row per (userId, movieId, timestamp).
FACTS_VIEW_SQL = """
facts AS (
  SELECT CAST(userId AS INT) AS user_id,
         CAST(movieId AS INT) AS movie_id,
         CAST(rating AS REAL) AS rating,
         "timestamp" AS rating_ts,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INT) AS rating_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY userId, movieId, "timestamp" ORDER BY batch_no, line_no) AS rn
    FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
  ) WHERE rn = 1
)"""

# Catalog: per non-null movieId, title and genres of its last row.
CATALOG_VIEW_SQL = """
catalog AS (
  SELECT CAST(movieId AS INT) AS movie_id, title, genres
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY movieId ORDER BY batch_no DESC, line_no DESC) AS rn
    FROM movies WHERE movieId IS NOT NULL
  ) WHERE rn = 1
)"""


def round_sql(expr: str, places: int) -> str:
    """Half-away-from-zero rounding of a double, as the jobs do it."""
    return f"CAST(round(CAST({expr} AS DECIMAL(24,14)), {places}) AS DOUBLE)"


def _views(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


# Facts as stored by every load with quarantine.
FACTS_SQL = _views(FACTS_VIEW_SQL) + "SELECT * FROM facts"

def daily_sql(facts: str) -> str:
    """Daily metrics of the facts that a query gives, in date order."""
    return f"""
SELECT rating_date, CAST(count(*) AS INT) AS ratings_cnt,
       CAST(count(DISTINCT user_id) AS INT) AS users_active,
       {round_sql('avg(rating)', 3)} AS avg_rating
FROM ({facts}) f GROUP BY rating_date ORDER BY rating_date"""


# Daily metrics of the stored facts.
DAILY_SQL = daily_sql(FACTS_SQL)

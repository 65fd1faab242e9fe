"""Column names, table schemas and fixed values shared by every job.

Input tables use the delivery names (``userId``, ``movieId`` ...); the warehouse
uses snake-case names and 32-bit ids.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivery order of input rows: a later (batch_no, line_no) is a later line.
ORDER_COLUMNS = ("batch_no", "line_no")

# Natural key of a rating: one fact per (user, movie, time).
RATING_KEY = ("userId", "movieId", "timestamp")
FACT_KEY = ("user_id", "movie_id", "rating_ts")

RATINGS_REQUIRED = ("userId", "movieId", "rating", "timestamp")
MOVIES_REQUIRED = ("movieId", "title", "genres")

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

DIM_MOVIE_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

DIM_USER_SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType())])

FACT_RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rating_ts", T.LongType()),
        T.StructField("rating_date", T.DateType()),
    ]
)

# As stored, facts and movies also name the delivered line they come from, so
# that delivery order and not arrival order settles repeated keys. ``version``
# numbers the write that brought a fact.
_LINE_FIELDS = [T.StructField("batch_no", T.IntegerType()), T.StructField("line_no", T.LongType())]
STORED_MOVIE_SCHEMA = T.StructType([*DIM_MOVIE_SCHEMA.fields, *_LINE_FIELDS])
STORED_FACT_SCHEMA = T.StructType(
    [*FACT_RATING_SCHEMA.fields, *_LINE_FIELDS, T.StructField("version", T.IntegerType())]
)

# Stored facts that no longer count, by key and version.
REPLACED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating_ts", T.LongType()),
        T.StructField("version", T.IntegerType()),
    ]
)

# Per delivery, the rows that lack a key; any such row rejects it in a strict load.
# ``version`` numbers the load that judged it.
DELIVERY_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("ratings_missing_key", T.LongType()),
        T.StructField("movies_missing_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
    ]
)

# Facts per movie and rating value, as changes that add up.
RATING_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("facts", T.LongType()),
    ]
)

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rating_date", T.DateType()),
        T.StructField("ratings_cnt", T.IntegerType()),
        T.StructField("users_active", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)

# As stored, a day's latest version holds; zero ratings mean the day has none left.
STORED_DAILY_SCHEMA = T.StructType([*DAILY_METRICS_SCHEMA.fields, T.StructField("version", T.IntegerType())])

# Facts per movie and rating value in periods of 1, 2, 4, ... days, as changes that add up.
MOVIE_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("facts", T.LongType()),
    ]
)

# Parts of the daily table that add up: users as bitmaps, ratings as counts.
DAY_USERS_SCHEMA = T.StructType(
    [
        T.StructField("rating_date", T.DateType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("users", T.BinaryType()),
    ]
)
DAY_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("rating_date", T.DateType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("facts", T.LongType()),
    ]
)

CHECK_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# Genre value given to a movie with no genre flag set.
NO_GENRES = "(no genres listed)"

# Separator of genre lists and of legacy catalog fields.
GENRE_SEPARATOR = "|"

# Built-in legacy genre vocabulary, in flag order, used only when the genre
# list file is absent.
FALLBACK_GENRES = (
    "unknown", "Action", "Adventure", "Animation", "Children's", "Comedy",
    "Crime", "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror",
    "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)

# Field texts that a delimited-file reader treats as missing values (the
# common dataframe-library default set), besides the empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Character set of the legacy export files.
LEGACY_CHARSET = "ISO-8859-1"

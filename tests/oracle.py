"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("ratings", "movies", "item_lines", "data_lines", "genre_lines")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(source_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(source_dir).execute(sql).fetchall()]


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> bool:
    if ordered:
        return actual == expected
    return sorted(map(repr, actual)) == sorted(map(repr, expected))

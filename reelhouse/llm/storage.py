"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.sources.tables import fresh_folder


def saved(rows: DataFrame) -> DataFrame:
    """Write rows to a new table in shared storage and read them back.

    Later steps then start from the files, so they neither repeat the work nor
    lose it with an executor.
    """
    folder = fresh_folder(rows.sparkSession, "llm")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

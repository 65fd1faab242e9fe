"""Lookups by movie in a laid-out fact table, and the older export's text files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.operators.layout import interleave, part_number
from reelhouse.plans import warehouse
from reelhouse.plans.warehouse import Warehouse
from tests.oracle import rows_of, same_rows


def test_places_on_the_curve(spark):
    rows = spark.range(64).select(F.col("id").cast("int").alias("n"))
    got = rows_of(rows.select("n", interleave(F.shiftright("n", 3), F.col("n") % 8, 3), part_number(F.col("n"), [5, 5 * 4, 40])))
    for n, place, part in got:
        a, b = n >> 3, n % 8
        assert place == sum(((a >> k & 1) << 2 * k + 1) | ((b >> k & 1) << 2 * k) for k in range(3))
        assert part == sum(n > p for p in (5, 20, 40))


def test_few_files_hold_a_movie_or_a_period(spark, sf01, scratch):
    root = f"{scratch}/wh"
    everything = rows_of(warehouse.load_with_quarantine(spark, sf01, warehouse_dir=root))
    wh = Warehouse.at(spark, root)
    warehouse.layout_facts(wh, files=240)
    files = glob.glob(f"{wh.store.segments('fact_rating')[0].replace('file:', '')}/rating_year=*/*.parquet")
    bounds = []
    for path in files:
        group = pq.ParquetFile(path).metadata
        names = group.schema.to_arrow_schema().names
        stats = [group.row_group(i).column(names.index(c)).statistics for c in ("movie_id", "rating_date") for i in range(group.num_row_groups)]
        bounds.append([(s.min, s.max) for s in stats])
    movie = sorted(r[1] for r in everything)[len(everything) // 2]
    day = sorted(r[4] for r in everything)[len(everything) // 2]
    assert len(files) >= 100
    assert sum(low <= movie <= high for (low, high), _ in bounds) <= len(files) / 6
    assert sum(low <= day <= high for _, (low, high) in bounds) <= len(files) / 6

    listed = [movie, movie, None, 2**40, -5]
    assert same_rows(rows_of(warehouse.read_facts_of(wh, listed)), [r for r in everything if r[1] == movie])
    assert same_rows(rows_of(warehouse.read_facts_of(wh, listed, day)), [r for r in everything if r[1] == movie and r[4] >= day])
    assert rows_of(warehouse.read_facts_of(wh, [])) == []
    assert same_rows(rows_of(warehouse.read_facts_of(wh, {r[1] for r in everything})), everything)


def write_lines(folder, **files: bytes) -> None:
    for name, content in files.items():
        (folder / name.replace("_", ".")).write_bytes(content)

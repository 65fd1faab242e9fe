"""CSV files load by their line order, and damaged numbers never become nulls.

Every line here is made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from reelhouse.__main__ import main
from reelhouse.plans.pipeline import load_csv_files
from reelhouse.plans.warehouse import Warehouse
from tests.oracle import rows_of

RATINGS = "rating,userId,extra,movieId,timestamp\n4.0,1,x,1,10\n1.0,1,x,1,10\n,2,x,1,11\n5.0,,x,1,12\n3.5,3,x,9,13\n"
MOVIES = 'movieId,title,genres\n1,Old,Drama\n2,NA,Comedy\n1,"Two\nlines, ""quoted""", Drama \n'


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_files_load_and_rank(spark, scratch):
    _write(f"{scratch}/in/ratings.csv", RATINGS)
    _write(f"{scratch}/in/movies.csv", MOVIES)
    report = load_csv_files(spark, f"{scratch}/in", f"{scratch}/wh")
    assert sorted(rows_of(report)) == [(1, 'Two\nlines, "quoted"', " Drama ", 2, 4.0), (2, None, "Comedy", 0, None)]
    wh = Warehouse.at(spark, f"{scratch}/wh/warehouse")
    assert wh.read("fact_rating").count() == 3 and wh.read("quarantine_ratings").count() == 1


def test_the_command_line_takes_csv_files(spark, scratch):
    _write(f"{scratch}/in/ratings.csv", "userId,movieId,rating,timestamp\n1,1,4,10\n")
    _write(f"{scratch}/in/movies.csv", "movieId,title,genres\n1,One,Drama\n")
    assert main(["--source", f"{scratch}/in", "--warehouse", f"{scratch}/wh", "--csv", "--batch", "1"]) == 0
    assert rows_of(Warehouse.at(spark, f"{scratch}/wh/warehouse").read("daily_metrics"))[0][1] == 1

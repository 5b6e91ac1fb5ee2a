"""CSV files with line breaks inside values, read in many small splits.  The texts are made up to be awkward."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from shoplytics.sources.csv_records import read_headed_csv
from shoplytics.sources.raw import CSV_READ_OPTIONS


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_splits(spark, tmp_path, small_splits, end):
    draw = random.Random(6)
    parts = ["a", ",", '"', "\n", "\r\n", "\r", " ", "é", "word", "\n\n"]
    text = lambda: "".join(draw.choices(parts, k=draw.randint(1, 12))) + "."
    rows = [(str(i), text(), text()) for i in range(200)] + [("long", "line\n" * 700 + ".", '"')]
    rows += [(f"b{i}", text(), "x") for i in range(50)]
    for name, part in (("a.csv", rows[:120]), ("b.csv", rows[120:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=end)
            writer.writerows([("id", "first", "second"), *part])
    found = read_headed_csv(spark, str(tmp_path), CSV_READ_OPTIONS)
    assert found.rdd.getNumPartitions() > 10
    assert Counter(tuple(r) for r in found.collect()) == Counter(rows)


def test_plain_files_are_split_by_spark(spark, tmp_path, small_splits):
    with open(tmp_path / "a.csv", "w", encoding="utf-8") as file:
        file.write("id,first\n" + "".join(f'{i},"say ""{i}"""\n' for i in range(300)))
    found = read_headed_csv(spark, str(tmp_path), CSV_READ_OPTIONS)
    assert found.rdd.getNumPartitions() > 5 and "MapInArrow" not in found._jdf.queryExecution().toString()
    assert {tuple(r) for r in found.collect()} == {(str(i), f'say "{i}"') for i in range(300)}

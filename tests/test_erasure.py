"""A lake without a customer equals one that their lines never reached."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parley.plans import batch, erasure
from parley.sources import lake
from parley.sources.tables import read_feed_lines


def build(spark, drops, root):
    for month, lines in drops.items():
        batch.run_batch(spark, lines, root, f"{month}-01", month, keep_intermediates=month == min(drops), enforce_gate=False)


def contents(spark, root):
    """All rows of every dataset of every run, by run date and dataset."""
    found = {}
    for date in batch.runs(spark, root):
        for dataset in lake.list_children(spark, f"{root}/{date}"):
            path = f"{root}/{date}/{dataset}"
            if dataset == lake.RAW:
                rows = batch.landed_lines(spark, root, date)
            elif dataset.endswith(".csv"):
                rows = spark.read.text(path)
            elif dataset[0] == "_":
                continue
            else:
                rows = spark.read.parquet(path)
            found[date, dataset] = Counter(map(repr, rows.collect()))
    return found


@pytest.fixture(scope="module")
def drops(spark, data_root, tmp_path_factory):
    """The three fullest drops."""
    lines = read_feed_lines(spark, os.path.join(data_root, "odd"))
    split = batch.split_by_drop(lines, str(tmp_path_factory.mktemp("drops") / "lines"))
    return dict(list(split.items())[:3])


def test_which_lines_are_a_customers(spark):
    # Made-up checked lines: valid ones by their ids, unreadable ones by the digits in their text.
    rows = [
        (1, None, 7, 1, 2, ""), (2, None, 1, 7, None, ""), (3, None, None, None, 7, ""), (4, None, 1, 2, None, "7"),
        (5, "bad", None, None, None, '{"fromId": 7'), (6, "bad", None, None, None, "77, 17 and 71"), (7, "bad", 7, 7, 7, ""), (8, "bad", None, None, None, "x7y"),
    ]
    frame = spark.createDataFrame(rows, "lineId int, _reason string, customerId long, fromId long, toId long, line string")
    assert {r.lineId for r in frame.where(erasure.is_of_customer(7)).collect()} == {1, 2, 3, 5, 8}
    assert frame.where(F.isnull(erasure.is_of_customer(7))).count() == 0


def test_an_empty_lake(spark, scratch):
    assert erasure.erase_customer(spark, f"{scratch}/none", 1).count() == 0
    assert erasure.most_active_customer(spark, f"{scratch}/none") is None

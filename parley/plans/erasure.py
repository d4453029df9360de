"""Erase one customer from every run of the lake, as a deletion request demands.

A run is rebuilt from its raw lines, so an erasure only has to take the customer's lines out of them: the
later steps of the monthly batch then redo the quarantine, the messages, the summary with its export, the checks and
the inventory.  Runs without a line of the customer are not touched.

The lines to keep are stored before the raw ones are replaced, and a note in the run says so until it is rebuilt.  An
erasure that stopped anywhere is finished by the next one, whichever customer that is for.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.plans import batch
from parley.sources import feeds, lake

REPORT_SCHEMA = "drop_month string, lines_erased bigint, lines_left bigint, summary_rows bigint"

_KEPT_LINES = "_kept_lines"
_NOTE = "_erasure"
_PREPARING, _REPLACING, _DONE = "preparing", "replacing", "done"


def is_of_customer(customer: int) -> Column:
    """Whether a checked message line is from, to or about a customer, or is unreadable and holds their number."""
    named = F.array_contains(F.array("customerId", "fromId", "toId"), F.lit(customer).cast("long"))
    # An array with a null and without the customer gives null.
    return F.when(F.col("_reason").isNull(), F.coalesce(named, F.lit(False))).otherwise(F.col("line").rlike(f"(?<![0-9]){customer}(?![0-9])"))


def message_lines(spark: SparkSession, lake_root: str, run_dates: list[str]) -> DataFrame:
    """The landed message lines of these runs with their ``run_date``, typed and with the reason why one is invalid."""
    return feeds.checked_message_lines(batch.lines_of_runs(spark, lake_root, run_dates, (feeds.MESSAGES_FEED,)), "run_date")


def most_active_customer(spark: SparkSession, lake_root: str) -> int | None:
    """The customer with the most valid message lines in the lake; the smallest number of several."""
    lines = message_lines(spark, lake_root, list(batch.runs(spark, lake_root)))
    counted = lines.where("_reason IS NULL AND customerId IS NOT NULL").groupBy("customerId").count()
    row = counted.orderBy(F.desc("count"), "customerId").first()
    return row and row["customerId"]


def _rebuild(spark: SparkSession, lake_root: str, run_date: str, drop_month: str) -> None:
    """Put the kept lines in the place of the raw ones and redo all later steps."""
    kept = lake.run_path(lake_root, run_date, _KEPT_LINES)
    lines = lake.read_parquet(spark, kept, schemas.FEED_LINES)
    lake.write_json_lines(lines, batch.raw_path(lake_root, run_date, feeds.MESSAGES_FEED))
    batch.rebuild(spark, lake_root, run_date, drop_month)


def _finish(spark: SparkSession, lake_root: str, run_date: str) -> None:
    """Empty the kept lines, which a later erasure would not look through."""
    lake.write_parquet(spark.createDataFrame([], schemas.FEED_LINES), lake.run_path(lake_root, run_date, _KEPT_LINES))
    lake.write_note(spark, lake.run_path(lake_root, run_date, _NOTE), _DONE)


def erase_customer(spark: SparkSession, lake_root: str, customer: int) -> DataFrame:
    """Take a customer out of every dataset of every run; one row per run with the lines erased and left.

    Afterwards each run is as if the customer's lines had never arrived.  Erasing them again changes nothing.
    """
    drops = batch.runs(spark, lake_root)
    for date, drop in drops.items():
        note = lake.read_note(spark, lake.run_path(lake_root, date, _NOTE)) or _DONE
        if note == _REPLACING:
            _rebuild(spark, lake_root, date, drop)
        if note != _DONE:
            _finish(spark, lake_root, date)

    counted = message_lines(spark, lake_root, list(drops)).groupBy("run_date").agg(
        F.count_if(is_of_customer(customer)).alias("erased"), F.count(F.lit(1)).alias("lines")
    )
    counts = {r["run_date"]: (r["erased"], r["lines"]) for r in counted.collect()}

    def erase(date: str) -> None:
        note = lake.run_path(lake_root, date, _NOTE)
        lake.write_note(spark, note, _PREPARING)
        kept = message_lines(spark, lake_root, [date]).where(~is_of_customer(customer))
        lake.write_parquet(kept.select(*schemas.FEED_LINES.fieldNames()), lake.run_path(lake_root, date, _KEPT_LINES))
        lake.write_note(spark, note, _REPLACING)
        _rebuild(spark, lake_root, date, drops[date])
        _finish(spark, lake_root, date)

    with ThreadPoolExecutor(batch.CONCURRENT_RUNS) as pool:
        list(pool.map(erase, [date for date, (erased, _) in counts.items() if erased]))

    report = []
    for date, drop in drops.items():
        erased, lines = counts.get(date, (0, 0))
        report.append((drop, erased, lines - erased, batch.summary_rows(spark, lake_root, date)))
    return spark.createDataFrame(report, REPORT_SCHEMA)

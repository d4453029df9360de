"""The monthly batch: one drop of raw feeds in, a published, checked, catalogued summary out.

Steps, each writing its datasets under ``<lake>/<run_date>/`` (see ``parley.sources.lake``):

1. ``land``       the drop's raw lines, unchanged, as JSON Lines, one folder per feed
2. ``parse``      typed messages and orders from the landed lines; invalid lines quarantined
3. ``enrich``     messages with epoch time, year and month, partitioned by year and month;
                  then the checks on messages and orders, before anything is published
4. ``publish``    the conversation summary as city-partitioned Parquet plus a CSV export
5. ``gate``       the checks on the summary, the conversation count gate among them
6. ``inventory``  the lake inventory refreshed for this run date

A failed required check ends the run at its step.  The checks take one pass over each stored dataset.

Later steps read what earlier steps wrote, never the original input, so a run can
be repeated from its own snapshot.  Every step overwrites its own dataset and
commits ``_SUCCESS`` last; ``resume=True`` skips steps whose dataset is complete,
so a run that stopped anywhere -- even inside a write -- finishes with exactly the
datasets of an uninterrupted run.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parley import schemas
from parley.config import INGESTED_AT
from parley.operators import conversations as conv
from parley.operators import quality
from parley.operators.enrich import enrich_messages
from parley.sources import feeds, lake

GATE_SCHEMA = "expected bigint, actual bigint, passed boolean"
CHECKS_SCHEMA = f"`check` string, {GATE_SCHEMA}"
LANDING_SCHEMA = "feed string, files bigint, lines bigint"
#: Checks whose failure fails a run.  The others are only recorded, since a month may be quiet, messages
#: may land late and a chat may come from unknown apps alone.
REQUIRED_CHECKS = ("enrich_row_count", "opener_present", "conversation_count")

STEPS = ("land", "parse", "enrich", "publish", "gate", "inventory")

#: A run's notes: the drop it is for, what it landed, stored once all feeds are complete, and whether its lines are repaired.
DROP_NOTE = "_drop"
LANDED = "_landed"
REPAIRS = "_repairs"

#: Runs built or rebuilt at once; runs of different dates share no dataset.
CONCURRENT_RUNS = 4


def raw_path(lake_root: str, run_date: str, feed: str) -> str:
    return f"{lake.run_path(lake_root, run_date, lake.RAW)}/{quote(feed, safe='')}"


def feed_of(folder: str) -> str:
    """The feed whose raw lines a folder of that name holds."""
    return unquote(folder)


def runs(spark: SparkSession, lake_root: str) -> dict[str, str]:
    """The drop month of every run in the lake, by run date."""
    dates = sorted(name for name in lake.list_children(spark, lake_root) if name[0] not in "_.")
    notes = {date: lake.read_note(spark, lake.run_path(lake_root, date, DROP_NOTE)) for date in dates}
    return {date: drop for date, drop in notes.items() if drop is not None}


def lines_of_runs(spark: SparkSession, lake_root: str, run_dates: list[str], of_feeds: tuple[str, ...]) -> DataFrame:
    """The landed lines of these runs and feeds, read in one pass, with their ``run_date``."""
    paths = [raw_path(lake_root, date, feed) for date in run_dates for feed in of_feeds]
    held = [path for path in paths if lake.is_complete(spark, path)]
    if not held:
        return spark.createDataFrame([], schemas.FEED_LINES).withColumn("run_date", F.lit(""))
    # A file lies at <run_date>/<raw area>/<feed>/<file>.
    run_date = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -4)
    return spark.read.schema(schemas.FEED_LINES).json(held).select("*", run_date.alias("run_date"))


def summary_rows(spark: SparkSession, lake_root: str, run_date: str) -> int:
    return _maybe_summary(spark, lake.run_path(lake_root, run_date, lake.SUMMARY)).count()


def rebuild(spark: SparkSession, lake_root: str, run_date: str, drop_month: str) -> None:
    """Redo everything that follows from a run's raw lines, after these or their repairs changed."""
    landed = lake.list_children(spark, lake.run_path(lake_root, run_date, lake.RAW))
    note_landing(spark, lake_root, run_date, [feed_of(folder) for folder in landed])
    intermediates = lake.exists(spark, lake.run_path(lake_root, run_date, lake.OPENERS))
    run_batch(spark, None, lake_root, run_date, drop_month, keep_intermediates=intermediates, enforce_gate=False)


def landed_lines(spark: SparkSession, lake_root: str, run_date: str) -> DataFrame:
    """The raw lines of a run, as landed."""
    report = lake.read_parquet(spark, lake.run_path(lake_root, run_date, LANDED), LANDING_SCHEMA)
    paths = [raw_path(lake_root, run_date, r["feed"]) for r in report.collect()]
    return spark.read.schema(schemas.FEED_LINES).json(paths) if paths else spark.createDataFrame([], schemas.FEED_LINES)


def land_raw(feed_lines: DataFrame, lake_root: str, run_date: str, drop_month: str) -> DataFrame:
    """Land one drop's lines unchanged and report, per feed, its files and lines.

    Lines are stored as JSON Lines records ``{lineId, fileName, feed, landedAt,
    line}``: the text of each line is kept exactly (JSON string escaping round-trips
    every character), the files stay splittable, and nothing is parsed or dropped.
    The report is computed from the landed copy.
    """
    spark = feed_lines.sparkSession
    drop = feeds.drop_lines(feed_lines, drop_month).select(*schemas.FEED_LINES.fieldNames())
    names = [r["feed"] for r in drop.select("feed").distinct().collect()]
    for feed in names:
        lake.write_json_lines(drop.where(F.col("feed") == F.lit(feed)), raw_path(lake_root, run_date, feed))
    # A feed that only an earlier landing of this date had keeps its folder, without a line.
    for folder in set(lake.list_children(spark, lake.run_path(lake_root, run_date, lake.RAW))) - {quote(n, safe="") for n in names}:
        lake.write_json_lines(drop.limit(0), f"{lake.run_path(lake_root, run_date, lake.RAW)}/{folder}")
    return note_landing(spark, lake_root, run_date, names)


def note_landing(spark: SparkSession, lake_root: str, run_date: str, names: list[str]) -> DataFrame:
    """Count the landed lines of these feeds and store the report, which completes the landing."""
    path = lake.run_path(lake_root, run_date, LANDED)
    reports = spark.createDataFrame([], LANDING_SCHEMA)
    if names:
        reports = landing_report(spark.read.schema(schemas.FEED_LINES).json([raw_path(lake_root, run_date, n) for n in names]))
    lake.write_parquet(reports, path)
    return lake.read_parquet(spark, path, LANDING_SCHEMA)


def landing_report(landed: DataFrame) -> DataFrame:
    return landed.groupBy("feed").agg(
        F.count_distinct("fileName").alias("files"), F.count(F.lit(1)).alias("lines")
    )


def split_by_drop(feed_lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Each drop's lines, the fullest drop first, from one pass over lines of many drops.

    The lines are stored by drop, so a run over one of them reads no other's files.
    """
    spark = feed_lines.sparkSession
    month = F.regexp_extract("fileName", r"^drop=([0-9]{4}-[0-9]{2})/", 1)
    lake.write_parquet(feed_lines.withColumn("drop_month", month).where("drop_month <> ''"), folder, ("drop_month",))
    stored = spark.read.schema(StructType([*schemas.FEED_LINES, StructField("drop_month", StringType())])).parquet(folder)
    drops = stored.groupBy("drop_month").count().orderBy(F.desc("count"), "drop_month").collect()
    return {r["drop_month"]: spark.read.schema(schemas.FEED_LINES).parquet(f"{folder}/drop_month={r['drop_month']}") for r in drops}


def _parsed_paths(lake_root: str, run_date: str) -> dict[str, str]:
    return {
        "messages": lake.run_path(lake_root, run_date, "parsed_messages"),
        "orders": lake.run_path(lake_root, run_date, "parsed_orders"),
        "quarantine": lake.run_path(lake_root, run_date, lake.QUARANTINE),
    }


def parse_landed(spark: SparkSession, lake_root: str, run_date: str) -> None:
    """Type the landed lines; write valid messages, valid orders and the quarantine.

    Every line is parsed once, into a staging table partitioned by feed and validity
    (hidden from readers and the inventory by its leading underscore); the three
    outputs are then pruned reads of it.  A message's arrival time (``ingestedAt``)
    is the landing time of its line, carried along, so no join is needed.
    """
    landed = landed_lines(spark, lake_root, run_date)
    if lake.read_note(spark, lake.run_path(lake_root, run_date, REPAIRS)):
        landed = feeds.repaired_lines(landed)
    paths = _parsed_paths(lake_root, run_date)
    staging = lake.run_path(lake_root, run_date, "_parsing")
    typed = feeds.checked_lines(landed)
    lake.write_parquet(typed, staging, ("feed", "valid"), balance=False)
    checked = spark.read.schema(typed.schema).parquet(staging)
    valid = checked.where(F.col("valid"))
    messages = valid.where(F.col("feed") == F.lit(feeds.MESSAGES_FEED)).withColumn(INGESTED_AT, F.col("landedAt"))
    lake.write_parquet(messages.select(*schemas.MESSAGES.fieldNames()), paths["messages"])
    orders = valid.where(F.col("feed") == F.lit(feeds.ORDERS_FEED))
    lake.write_parquet(orders.select(*schemas.ORDERS.fieldNames()), paths["orders"])
    lake.write_parquet(feeds.quarantined_rows(checked.where(~F.col("valid"))), paths["quarantine"])
    lake.remove_own_folder(spark, staging)


def run_batch(
    spark: SparkSession,
    feed_lines: DataFrame | None,
    lake_root: str,
    run_date: str,
    drop_month: str,
    keep_intermediates: bool = False,
    resume: bool = True,
    stop_after: str | None = None,
    enforce_gate: bool = True,
    required_checks: tuple[str, ...] = REQUIRED_CHECKS,
) -> DataFrame:
    """Process one monthly drop end to end and return the published summary.

    ``stop_after`` ends the run after the named step (to run part of a batch);
    ``resume`` skips steps whose output is complete and newer than its input, so once a
    step is redone all later ones are.  A run date belongs to one drop: a resumed run
    for another drop month is refused.  ``feed_lines`` may be None where the drop has landed.
    A check named in ``required_checks`` that fails raises ``CheckFailed`` naming both
    counts; the datasets written so far stay, as the run's evidence.  Checks on
    messages and orders run before publishing, those on the summary after both sinks are written.
    ``enforce_gate=False`` records all outcomes without stopping (for backfills
    that must finish every month and review the gates afterwards).
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    paths = _parsed_paths(lake_root, run_date)
    landed_path = lake.run_path(lake_root, run_date, LANDED)
    enriched_path = lake.run_path(lake_root, run_date, lake.ENRICHED)
    summary_path = lake.run_path(lake_root, run_date, lake.SUMMARY)
    csv_path = lake.run_path(lake_root, run_date, lake.SUMMARY_CSV)

    held = lake.read_note(spark, lake.run_path(lake_root, run_date, DROP_NOTE)) if resume else None
    if held is None:
        lake.write_note(spark, lake.run_path(lake_root, run_date, DROP_NOTE), drop_month)
    elif held != drop_month:
        raise ValueError(f"run date {run_date} holds the drop {held}, not {drop_month}")
    newest_input = 0 if resume else None

    def done(*ps: str) -> bool:
        """Whether the next step's outputs can stay; from the first that cannot, none can."""
        nonlocal newest_input
        times = [lake.completed_at(spark, p) for p in ps]
        fresh = newest_input is not None and all(t is not None and t >= newest_input for t in times)
        newest_input = max(times) if fresh else None
        return fresh

    def stop(step: str) -> bool:
        return stop_after == step

    def enforce(report: DataFrame) -> None:
        if enforce_gate:
            quality.enforce(report.where(F.col("check").isin(*required_checks)))

    if not done(landed_path):
        land_raw(feed_lines, lake_root, run_date, drop_month)
    if stop("land"):
        return _maybe_summary(spark, summary_path)

    if not done(paths["messages"], paths["orders"], paths["quarantine"]):
        parse_landed(spark, lake_root, run_date)
    if stop("parse"):
        return _maybe_summary(spark, summary_path)

    if not done(enriched_path):
        messages = lake.read_parquet(spark, paths["messages"], schemas.MESSAGES)
        lake.write_parquet(enrich_messages(messages), enriched_path, ("year", "month"))
    message_checks, conversations = _message_checks(spark, lake_root, run_date, drop_month)
    enforce(_store_checks(spark, lake_root, run_date, message_checks))
    if stop("enrich"):
        return _maybe_summary(spark, summary_path)

    enriched = lake.read_parquet(spark, enriched_path, schemas.ENRICHED_MESSAGES)
    orders = lake.read_parquet(spark, paths["orders"], schemas.ORDERS)
    if not done(summary_path, csv_path):
        summary = conv.conversation_summary(enriched, orders)
        lake.publish_summary(summary, lake_root, run_date)
    kept = [lake.run_path(lake_root, run_date, name) for name in (lake.OPENERS, lake.DELAYS, lake.LAST_STAGES, lake.AGGREGATIONS)]
    if keep_intermediates and not done(*kept):
        write_intermediates(enriched, lake_root, run_date)
    published = lake.read_summary(spark, summary_path)
    if stop("publish"):
        return published

    enforce(_store_checks(spark, lake_root, run_date, message_checks + _summary_checks(spark, lake_root, run_date, conversations)))
    if stop("gate"):
        return published

    lake.update_inventory(spark, lake_root, run_date)
    return published


def _message_checks(spark: SparkSession, lake_root: str, run_date: str, drop_month: str) -> tuple[list[tuple], int]:
    """(check, expected, actual) for a run's stored messages and orders, and the number of its conversations."""
    paths = _parsed_paths(lake_root, run_date)
    enriched = lake.read_parquet(spark, lake.run_path(lake_root, run_date, lake.ENRICHED), schemas.ENRICHED_MESSAGES)
    counts = quality.message_counts(enriched, drop_month).first()
    has_orders = not lake.read_parquet(spark, paths["orders"], schemas.ORDERS).isEmpty()
    checks = [
        ("messages_not_empty", 1, min(1, counts["messages"])),
        ("orders_not_empty", 1, int(has_orders)),
        ("enrich_row_count", lake.read_parquet(spark, paths["messages"], schemas.MESSAGES).count(), counts["messages"]),
        ("messages_in_month", 0, counts["outside_month"]),
    ]
    return checks, counts["conversations"]


def _summary_checks(spark: SparkSession, lake_root: str, run_date: str, conversations: int) -> list[tuple]:
    """(check, expected, actual) for a run's published summary."""
    counts = quality.summary_counts(lake.read_summary(spark, lake.run_path(lake_root, run_date, lake.SUMMARY))).first()
    return [
        ("summary_not_empty", 1, min(1, counts["summaries"])),
        ("has_messages", 0, counts["without_messages"]),
        ("opener_present", 0, counts["without_opener"]),
        ("conversation_count", conversations, counts["summaries"]),
    ]


def _store_checks(spark: SparkSession, lake_root: str, run_date: str, checks: list[tuple]) -> DataFrame:
    """Store the outcomes known so far with the run, the count gate also on its own, and return the report."""
    path = lake.run_path(lake_root, run_date, lake.CHECKS)
    rows = [(name, expected, actual, expected == actual) for name, expected, actual in checks]
    lake.write_parquet(spark.createDataFrame(rows, CHECKS_SCHEMA).coalesce(1), path)
    report = lake.read_parquet(spark, path, CHECKS_SCHEMA)
    if rows[-1][0] == "conversation_count":
        lake.write_parquet(spark.createDataFrame([rows[-1][1:]], GATE_SCHEMA).coalesce(1), lake.run_path(lake_root, run_date, lake.GATE))
    return report


def run_checks(spark: SparkSession, lake_root: str, run_date: str, drop_month: str) -> DataFrame:
    """Check the datasets that a finished run has stored; the report is stored with them and returned."""
    checks, conversations = _message_checks(spark, lake_root, run_date, drop_month)
    return _store_checks(spark, lake_root, run_date, checks + _summary_checks(spark, lake_root, run_date, conversations))


def _maybe_summary(spark: SparkSession, path: str) -> DataFrame:
    if lake.is_complete(spark, path):
        return lake.read_summary(spark, path)
    return spark.createDataFrame([], schemas.SUMMARY)


def write_intermediates(enriched: DataFrame, lake_root: str, run_date: str) -> None:
    """The four per-step tables (openers, delays, last stages, aggregations), for lineage
    and debugging."""
    lake.write_parquet(conv.first_message_senders(enriched), lake.run_path(lake_root, run_date, lake.OPENERS))
    lake.write_parquet(conv.first_response_delays(enriched), lake.run_path(lake_root, run_date, lake.DELAYS))
    lake.write_parquet(conv.last_message_order_stage(enriched), lake.run_path(lake_root, run_date, lake.LAST_STAGES))
    lake.write_parquet(conv.conversation_aggregations(enriched), lake.run_path(lake_root, run_date, lake.AGGREGATIONS))

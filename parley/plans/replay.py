"""Replay feed lines that monthly runs quarantined for formatting faults alone.

The raw area keeps every line as it landed.  A note in the run tells its parsing step to repair what it
can; the later steps of the monthly batch then bring the messages, the summary with its export, the quarantine and the inventory
up to date.  The note stays, so that whatever rebuilds the run later repairs its lines again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.plans import batch
from parley.sources import feeds, lake

REPORT_SCHEMA = "drop_month string, quarantined bigint, repaired bigint, summary_rows bigint"

_REPAIRING, _REPAIRED = "repairing", "repaired"


def replay_quarantined(spark: SparkSession, lake_root: str) -> DataFrame:
    """Bring the repairable lines of every run into its datasets; one row per run.

    ``quarantined`` counts the lines that are invalid as landed, and ``repaired`` those of them that the repairs make valid.
    Runs without such lines are not touched, nor is a run that has been replayed; one that stopped halfway is finished.
    """
    drops = batch.runs(spark, lake_root)
    landed = batch.lines_of_runs(spark, lake_root, list(drops), (feeds.MESSAGES_FEED, feeds.ORDERS_FEED))
    # A repair always changes the text.
    lines = feeds.repaired_lines(landed.withColumn("landed_line", F.col("line"))).withColumn("repaired", ~F.col("line").eqNullSafe(F.col("landed_line")))
    valid = feeds.line_reason(F.col("_obj")).isNull()
    counted = feeds.with_parsed_object(lines).groupBy("run_date").agg(
        F.count_if(F.col("repaired") | ~valid).alias("quarantined"), F.count_if("repaired").alias("repaired")
    )
    counts = {r["run_date"]: (r["quarantined"], r["repaired"]) for r in counted.collect()}

    def replay(date: str) -> None:
        note = lake.run_path(lake_root, date, batch.REPAIRS)
        if lake.read_note(spark, note) != _REPAIRED:
            lake.write_note(spark, note, _REPAIRING)
            batch.rebuild(spark, lake_root, date, drops[date])
            lake.write_note(spark, note, _REPAIRED)

    with ThreadPoolExecutor(batch.CONCURRENT_RUNS) as pool:
        list(pool.map(replay, [date for date, (_, repaired) in counts.items() if repaired]))
    report = [(drop, *counts.get(date, (0, 0)), batch.summary_rows(spark, lake_root, date)) for date, drop in drops.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)

"""Distinct people writing in chats over any period, from one stored sketch per day.

Distinct counts of days cannot be added up, because people write on several days.  Their sketches can be
merged: a day is kept as a HyperLogLog sketch of at most 16 KB, and a period's number of people is the
estimate of its days' union.  Adding the same messages twice changes nothing, so a drop that stopped halfway
is simply added again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.config import FROM_ID, SENT_SECONDS
from parley.functions.times import TIMED_MESSAGES_SQL, utc_date
from parley.operators.conversations import with_sent_seconds
from parley.sources import lake

#: 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
PERIODS = (1, 7, 28)
DAYS_SCHEMA = "day date, people binary, month string"


def daily_people(messages: DataFrame) -> DataFrame:
    """``day, people``: a sketch of the senders of each UTC day; rows without a sender or a readable time are left out."""
    timed = with_sent_seconds(messages).where(F.col(FROM_ID).isNotNull() & F.col(SENT_SECONDS).isNotNull())
    return timed.groupBy(utc_date(SENT_SECONDS).alias("day")).agg(F.hll_sketch_agg(FROM_ID, F.lit(SKETCH_BITS)).alias("people"))


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored days; none before the first messages are added."""
    if not lake.exists(spark, root):
        return spark.createDataFrame([], DAYS_SCHEMA)
    return spark.read.schema(DAYS_SCHEMA).parquet(root)


def add_messages(messages: DataFrame, root: str) -> None:
    """Merge new messages into the stored days.

    Only the days they were sent on change.  Days are stored by month, in one file each, and only the months of
    these days are read and rewritten.
    """
    new = daily_people(messages).withColumn("month", F.date_format("day", "yyyy-MM"))
    stored = read_days(messages.sparkSession, root).join(new.select("month").distinct(), "month", "left_semi")
    merged = new.unionByName(stored).groupBy("month", "day").agg(F.hll_union_agg("people").alias("people"))
    # Old files of these months go only when the job commits, so they can be read meanwhile.
    merged.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(root)


def people_between(days: DataFrame, first: date, last: date) -> float:
    """The estimated number of people who wrote from ``first`` to ``last``, both included."""
    row = days.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.hll_sketch_estimate(F.hll_union_agg("people"))).first()
    return float(row[0] or 0)


def people_per_period(days: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For each day from the first to the last stored one: the estimated people of the periods of so many days ending with it."""
    ends = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("after"), "day", "people")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("after") < length, F.col("people")))).cast("double").alias(f"participants_{length}d")
        for length in periods
    ]
    counted = ends.groupBy(F.date_add("day", F.col("after")).alias("day")).agg(*estimates)
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    every_day = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    return every_day.join(counted, "day", "left").na.fill(0.0)


# Reference SQL (DuckDB): the exact numbers, for the share of error that the estimates make.
PEOPLE_PER_PERIOD_SQL = "WITH " + TIMED_MESSAGES_SQL + """
, seen AS (SELECT DISTINCT CAST(make_timestamp(t * 1000000) AS DATE) AS day, fromId FROM timed WHERE t IS NOT NULL AND fromId IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT d.day, count(DISTINCT CASE WHEN s.day = d.day THEN fromId END),
       count(DISTINCT CASE WHEN s.day > d.day - 7 THEN fromId END), count(DISTINCT fromId)
FROM days d LEFT JOIN seen s ON s.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
"""

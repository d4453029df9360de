"""Shared helpers of the named jobs: where to write, and defaults derived from the data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.config import INGESTED_AT
from parley.functions.times import month_label


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local-mode session names none (a laptop, a test), a fresh local folder is
    created and registered as the checkpoint directory, so later ``checkpoint()``
    calls and streaming checkpoints have a home.  A cluster session without the
    setting is refused: a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if "/" in current else current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="parley-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/parley-{name}-{uuid.uuid4().hex[:12]}"


def busiest_drop_month(messages: DataFrame, default: str | None = None) -> str:
    """The drop month ('YYYY-MM' of ``ingestedAt``) with the most rows; ties go to the earliest.

    A one-row aggregate, fetched to pick the default month of month-scoped jobs.  An
    empty log gives ``default``, or an error when there is none.
    """
    row = (
        messages.groupBy(month_label(INGESTED_AT).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("m"))
        .first()
    )
    if row is None:
        if default is not None:
            return default
        raise ValueError("the message log is empty; no drop month to choose")
    return row["m"]

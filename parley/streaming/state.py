"""Tables that grow by one folder per micro-batch, keyed by the batch id.

``foreachBatch`` may run a batch again after a failure.  Each batch writes to its own
``batch=<id>`` folder with overwrite, so a re-run replaces its rows and never repeats
them.  Batches hold partial aggregates that merge in any order; readers merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.sources import lake


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """The rows a batch adds to the table."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_batches(
    spark: SparkSession, root: str, columns: str, before: int | None = None, since: int = 0, keep_batch: bool = False
) -> DataFrame:
    """All rows of the table, or those of batches from ``since`` on and before ``before`` (read by partition)."""
    schema = f"{columns}, batch bigint"
    rows = spark.read.schema(schema).parquet(root) if lake.exists(spark, root) else spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    if since:
        rows = rows.where(F.col("batch") >= since)
    return rows if keep_batch else rows.drop("batch")

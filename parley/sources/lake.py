"""The dated data lake: where each run's datasets live, how they are written and read back.

Layout, one folder per run date (the date a run is for, passed in, never "today")::

    <lake>/<run_date>/initial_datasets/<feed>/                 raw feed lines, JSON Lines
    <lake>/<run_date>/parsed_messages/  parsed_orders/         typed valid lines
    <lake>/<run_date>/quarantine/                              invalid lines with a reason
    <lake>/<run_date>/customer_courier_chat_messages_enhanced/year=Y/month=M/
    <lake>/<run_date>/first_message_senders/ ... aggregations/ (optional intermediates)
    <lake>/<run_date>/customer_courier_conversations/city_code=C/
    <lake>/<run_date>/customer_courier_conversations.csv/
    <lake>/<run_date>/conversation_count_gate/                 the gate's report
    <lake>/<run_date>/quality_checks/                          the report of all checks
    <lake>/_inventory/run_date=D/                               the lake inventory table

Names that begin with an underscore are a run's own notes, which readers and the inventory skip.
Every write replaces its dataset (``mode('overwrite')``), so a rerun for the same
run date is idempotent and other run dates are untouched.  Spark's commit protocol
writes ``_SUCCESS`` only after a dataset is complete; ``is_complete`` checks it,
which is how a resumed run skips finished steps and how readers refuse half-written
output.  Partitioned writes go through a ``rebalance`` hint so that adaptive
execution sizes the files instead of writing one file per task and partition value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.config import MONTH, YEAR

RAW = "initial_datasets"
QUARANTINE = "quarantine"
ENRICHED = "customer_courier_chat_messages_enhanced"
SUMMARY = "customer_courier_conversations"
SUMMARY_CSV = "customer_courier_conversations.csv"
OPENERS = "first_message_senders"
DELAYS = "first_responsetime_delays"
LAST_STAGES = "last_message_order_stage"
AGGREGATIONS = "aggregations"
DEDUPED = "chat_messages_deduplicated"
GATE = "conversation_count_gate"
CHECKS = "quality_checks"
INVENTORY_DIR = "_inventory"


def run_path(lake: str, run_date: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/{run_date}/{dataset}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark's file listings report it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder was fully written (its job committed ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def completed_at(spark: SparkSession, path: str) -> int | None:
    """When a dataset was last fully written (milliseconds), or None while it is not."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def write_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), balance: bool = True
) -> None:
    """Overwrite a Parquet dataset, optionally partitioned.

    ``balance`` puts a ``rebalance`` hint on the partition columns, so adaptive
    execution sizes the files instead of each task writing one file per partition
    value it holds; turn it off where the rows already sit in few partitions.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by and balance else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a JSON Lines dataset; timestamps keep their microseconds."""
    writer = df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store one line of text, such as the drop that a run is for."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The stored line, or None when there is none or it was never completed."""
    return spark.read.text(path).first()["value"] if is_complete(spark, path) else None


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dataset with its declared schema; refuse one that was never completed."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"dataset is missing or incomplete: {path}")
    return spark.read.schema(schema).parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A published, city-partitioned summary with its declared schema and column order.

    The declared schema types the partition column as a string, so a code such as
    ``'007'`` stays text; the default partition (empty or NULL city) reads as NULL;
    an existing but empty summary gives zero rows.
    """
    return read_parquet(spark, path, schemas.SUMMARY).select(*schemas.SUMMARY_COLUMNS)


def read_enriched(spark: SparkSession, path: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Enriched messages of one year or one month, reading only those partitions.

    The filter is on the partition columns, so Spark prunes the other folders
    before listing their files; rows with an unreadable time sit in the NULL
    partition and are never returned by a year or month read.
    """
    df = read_parquet(spark, path, schemas.ENRICHED_MESSAGES)
    if year is not None:
        df = df.where(F.col(YEAR) == F.lit(year))
    if month is not None:
        if year is None:
            raise ValueError("a month needs a year")
        df = df.where(F.col(MONTH) == F.lit(month))
    return df.select(*[f.name for f in schemas.ENRICHED_MESSAGES.fields])


def publish_summary(summary: DataFrame, lake: str, run_date: str) -> DataFrame:
    """Write the summary as city-partitioned Parquet, then export that Parquet as CSV.

    The CSV is made from the written Parquet rather than by recomputing the summary,
    so both sinks hold the same rows and the summary is computed once.  Returns the
    published rows as read back.
    """
    spark = summary.sparkSession
    path = run_path(lake, run_date, SUMMARY)
    write_parquet(summary, path, ("city_code",))
    published = read_summary(spark, path)
    write_csv(published, run_path(lake, run_date, SUMMARY_CSV))
    return published


def inventory(spark: SparkSession, lake: str, run_date: str | None = None) -> DataFrame:
    """One row per non-empty ``.json`` or ``.parquet`` data file of the lake (or of one run).

    Files are listed by Spark's ``binaryFile`` source without reading their bytes;
    names and folders starting with ``_`` or ``.`` (``_SUCCESS``, checksums,
    uncommitted ``_temporary`` output, the stored inventory) are skipped, and so are
    CSV exports by their extension.  A missing lake gives an empty table.
    """
    root = lake.rstrip("/") if run_date is None else f"{lake.rstrip('/')}/{run_date}"
    if not exists(spark, root):
        return spark.createDataFrame([], schemas.INVENTORY)
    prefix = qualified(spark, lake).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{json,parquet}")
        .load(root)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    rel = F.expr(f"substr(path, {len(prefix) + 1})")
    parts = F.split(rel, "/")
    n = F.size(parts)
    name = F.element_at(parts, -1)
    middle = F.slice(parts, 3, F.greatest(n - 3, F.lit(0)))
    return (
        files.where(F.col("path").startswith(prefix))
        .select(
            F.element_at(parts, 1).alias("run_date"),
            F.element_at(parts, 2).alias("dataset"),
            F.array_join(middle, "/").alias("partition"),
            name.alias("name"),
            F.regexp_extract(name, r"\.(json|parquet)$", 1).alias("type"),
            F.col("length").cast("long").alias("bytes"),
            parts.alias("_parts"),
        )
        .where(
            (n >= 3)
            & ~F.exists(F.col("_parts"), lambda p: p.startswith("_") | p.startswith("."))
            & (F.col("type") != F.lit(""))
        )
        .drop("_parts")
    )


def inventory_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/{INVENTORY_DIR}"


def update_inventory(spark: SparkSession, lake: str, run_date: str) -> DataFrame:
    """Refresh the stored inventory for one run date; rows of other dates stay as stored.

    Only ``<lake>/<run_date>`` is listed, and the write replaces just that date's own
    folder of the stored table, also when the run has no data files left.  Returns the
    whole stored inventory.
    """
    rows = inventory(spark, lake, run_date).where(F.col("run_date") == F.lit(run_date))
    path = inventory_path(lake)
    rows.drop("run_date").write.mode("overwrite").parquet(f"{path}/run_date={run_date}")
    stored = spark.read.schema(schemas.INVENTORY).parquet(path)
    return stored.select(*[f.name for f in schemas.INVENTORY.fields])

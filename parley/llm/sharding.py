"""Shards of near-equal size through a fixed set of virtual slots.

Every record hashes into one of ``SLOTS`` slots, for good.  A small versioned map says which
shard holds each slot.  Rebalancing edits the map, never the hash: slots of shards that are too
large move, the others stay.  The map has one row per slot whatever the data size, so it is
broadcast to the records, and their texts are never shuffled.

Rows with a null key hash by their other given columns; rows equal in all of them share a slot.
A null text has no bytes.  An empty table gives an empty result.  Columns of the input that have
the name of an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from parley.plans.common import work_root

SLOTS = 4096


def record_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(*keys: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from a hash of its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: Column, size: Column) -> DataFrame:
    """Rows and bytes of each slot that has any: ``virtual_slot, slot_rows, slot_bytes``."""
    return records.groupBy(slot.alias("virtual_slot")).agg(
        F.count(F.lit(1)).alias("slot_rows"), F.sum(size).alias("slot_bytes")
    )


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the map: slots dealt out in turn (``version, virtual_slot, shard``)."""
    return spark.range(slots).select(
        F.lit(1).alias("version"), F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def rebalanced_map(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a map: the same slots, with as few moves as an even load needs.

    In each shard the largest slots stay while they fit an equal share of all bytes; the rest,
    and the slots of shards that no longer exist, go one by one, largest first, to the shard that
    has least.  The fold runs over one row per slot.
    """
    loaded = slot_map.join(F.broadcast(sizes), "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("slot_bytes", F.lit(0)).alias("slot_bytes")
    )
    largest_first = Window.partitionBy("shard").orderBy(F.desc("slot_bytes"), "virtual_slot")
    stay = (F.col("shard") < shards) & (F.col("running") * shards <= F.col("total"))
    placed = (
        loaded.withColumn("running", F.sum("slot_bytes").over(largest_first))
        .crossJoin(F.broadcast(loaded.agg(F.sum("slot_bytes").alias("total"))))
        .withColumn("stay", stay)
    )
    kept = F.filter("all_slots", lambda s: s["stay"])
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            F.filter("kept", lambda s: s["shard"] == shard), F.lit(0).cast("long"), lambda total, s: total + s["slot_bytes"]
        ),
    )
    moving = F.sort_array(
        F.transform(
            F.filter("all_slots", lambda s: ~s["stay"]), lambda s: F.struct((-s["slot_bytes"]).alias("less"), s["virtual_slot"].alias("virtual_slot"))
        )
    )

    def place(state: Column, slot: Column) -> Column:
        to = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, k: F.when(k == to, load - slot["less"]).otherwise(load)).alias("loads"),
            F.concat(state["moves"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("moves"),
        )

    none = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    return (
        placed.groupBy((F.col("version") + 1).alias("version"))
        .agg(F.collect_list(F.struct("virtual_slot", "shard", "slot_bytes", "stay")).alias("all_slots"))
        .withColumn("kept", kept)
        .select(
            "version",
            F.transform("kept", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard"))).alias("stays"),
            F.aggregate(moving, F.struct(loads.alias("loads"), none.alias("moves")), place)["moves"].alias("moves"),
        )
        .select("version", F.inline(F.concat("stays", "moves")))
    )


def balanced_map(records: DataFrame, slot: Column, size: Column, shards: int) -> DataFrame:
    """Stores a first map and its rebalanced successor for these records; returns the successor.

    Both versions, with the bytes per slot they rest on, lie below one folder of the shared work area.
    """
    spark = records.sparkSession
    folder = work_root(spark, "slots")
    slot_sizes(records, slot, size).write.parquet(f"{folder}/sizes")
    first_map(spark, shards).write.parquet(f"{folder}/map/v=1")
    sizes, first = spark.read.parquet(f"{folder}/sizes"), spark.read.parquet(f"{folder}/map/v=1")
    rebalanced_map(first, sizes, shards).write.parquet(f"{folder}/map/v=2")
    return spark.read.parquet(f"{folder}/map/v=2")


def shard_records(records: DataFrame, keys: list[str], text: str, shards: int) -> DataFrame:
    """All columns of the records, with ``virtual_slot``, ``shard`` and the map's ``version``.

    Shard sizes differ by little more than a small slot: about a 4096th of all bytes, or one record.
    """
    records = records.drop("virtual_slot", "shard", "map_version")
    slot, size = virtual_slot(*keys), record_size(text)
    slot_map = balanced_map(records, slot, size, shards).withColumnRenamed("version", "map_version")
    return records.withColumn("virtual_slot", slot).join(F.broadcast(slot_map), "virtual_slot")


def numbered(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``: each record's place in its shard, from 0 without gaps, by virtual slot and then ``order``.

    Places are counted within each virtual slot and moved up by the rows of the slots before it, so
    no task sorts a whole shard.
    """
    rows = sharded.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("slot_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select("virtual_slot", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("first_place"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (
        sharded.withColumn("place", within)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("first_place") + F.col("place") - 1).cast("long"))
        .drop("place", "first_place")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard, in shards of near-equal bytes, and its place there."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", record_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return numbered(shard_records(documents, ["doc_id"], "text", shards).drop("text"), ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"
    )

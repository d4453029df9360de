import zlib

import pytest
from pyspark.sql import functions as F

from parley.llm import sharding
from tests.llm.rows import documents, stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shards_are_near_equal_and_gapless(spark, data_root, folder):
    rows = sharding.document_shards(spark, f"{data_root}/{folder}").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    sizes, slots = [0] * 16, [[] for _ in range(16)]
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_rebalancing_moves_few_slots_and_empties_a_closed_shard(spark):
    first = sharding.first_map(spark, 4, slots=400)
    sizes = spark.range(400).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 1).alias("slot_bytes"))
    even = sharding.rebalanced_map(first, sizes, 4)
    assert [r.version for r in even.select("version").distinct().collect()] == [2]
    moved = first.join(even, "virtual_slot").filter(first["shard"] != even["shard"]).count()
    assert moved <= 12
    for shards in (3, 5):
        changed = sharding.rebalanced_map(even, sizes, shards)
        loads = [r[0] for r in changed.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("slot_bytes")).select("sum(slot_bytes)").collect()]
        assert len(loads) == shards and max(loads) - min(loads) <= 7
        assert changed.count() == 400


def test_odd_rows(spark, scratch):
    assert sharding.document_shards(spark, stored(spark, f"{scratch}/none", documents=documents(spark, []))).count() == 0
    frame = documents(spark, [None, "", "long" * 100_000, "same", "same"]).withColumn("shard", F.lit("clash"))
    frame = frame.unionAll(frame).withColumn("doc_id", F.when(F.col("doc_id") < 4, F.col("doc_id")))
    out = sharding.shard_records(frame, ["doc_id", "text"], "text", 4)
    assert out.count() == 10 and set(out.columns) == {*frame.columns, "virtual_slot", "map_version"}
    assert {r.shard for r in out.collect()} <= {0, 1, 2, 3}

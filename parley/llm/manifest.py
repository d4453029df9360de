"""A Merkle manifest of a dataset: one root digest that vouches for every record, with a proof for each.

Every record has a leaf digest.  The leaves of a group, in order, are hashed in runs of ``WIDTH``, their digests
again, and so on up to the group's subroot; the subroots lead to the root in the same way.  Whoever holds the root
can check one record with its proof alone: the digests of its neighbours in each run on the way up.

A leaf's rank in its group, written in base ``WIDTH``, tells its place in each run.  Grouping by all digits but the
last makes the lowest runs, leaving out one digit more the next ones; each run keeps its children as nested structs.
This happens within blocks of ``WIDTH ** LEVELS`` leaves, so a row has a bounded size.  Opening the nested structs
again, from the top, gives every proof in the block without a join.  The digests of the blocks are the leaves of the
next tier, a table 256 times smaller; only whole blocks are joined with what their tier above says about them.

A null group is a group of its own and comes first.  A null or repeated order value is allowed: such rows are
leaves of their own, ordered by their digests.  A null field differs from an empty one.  An empty table has an
empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.plans.common import work_root

WIDTH = 16
_DIGIT_BITS = 4
LEVELS = 2
BLOCK = WIDTH**LEVELS

#: The columns that a manifest adds to those kept of a record.
RESULTS = ("leaf", "subroot", "root", "proof")


def record_digest(*fields: str | Column) -> Column:
    """SHA-256, in hex, of the fields one after the other: each as byte count, colon, value; a null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all neighbours in a proof, from the leaf's run up, each run from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["before"], run["after"]))), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest leads to with a proof; equal to the true root only for the leaf it was made for."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _ranked(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds each node's ``rank`` in its ``tree`` and the tree's ``size``; stores the nodes in sorted parts.

    Ranks are places in a part plus the rows of the parts before it, so that no task sorts a whole tree.
    """
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "place", F.monotonically_increasing_id()
    ).write.parquet(folder)
    placed = nodes.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("rows"))
    by_tree = Window.partitionBy("tree")
    before = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_place")).alias("offset"), F.sum("rows").over(by_tree).alias("size")
    )
    return placed.join(offsets, ["tree", "part"]).select("tree", "size", (F.col("place") + F.col("offset")).alias("rank"), "digest", "below")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes: its digest, and the nodes nested run by run in ``below``."""
    digits = [F.shiftright("rank", _DIGIT_BITS * k).bitwiseAND(WIDTH - 1).alias(f"digit{k}") for k in range(LEVELS)]
    block = F.shiftright("rank", _DIGIT_BITS * LEVELS).alias("block")
    rows = nodes.select("tree", "size", block, *digits, "digest", "below").repartition("tree", "block")
    for k in range(LEVELS):
        run = F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "digest", "below")))
        rows = rows.groupBy("tree", "size", "block", *[f"digit{up}" for up in range(k + 1, LEVELS)]).agg(run.alias("below"))
        # A node that is alone on its level is the top of its tree and is not hashed again.
        hashed = F.sha2(F.concat_ws("", F.col("below")["digest"]), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > WIDTH**k, hashed).otherwise(F.col("below")[0]["digest"]))
    return rows


def _climbed(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The stored tiers of blocks over the nodes; in the last one every tree has a single block."""
    tiers: list[DataFrame] = []
    while True:
        _rolled_up(nodes).write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(nodes.sparkSession.read.parquet(f"{folder}/{len(tiers)}"))
        if tiers[-1].filter(F.col("size") > BLOCK).isEmpty():
            return tiers
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = tiers[-1].select("tree", size, F.col("block").alias("rank"), "digest", F.lit(0).alias("below"))


def _opened(blocks: DataFrame) -> DataFrame:
    """One row per node of each block, its run's neighbours put before the block's own ``proof``."""
    kept = [c for c in blocks.columns if c not in ("block", "proof", "below")]
    rows = blocks
    for k in reversed(range(LEVELS)):
        digests = F.col("below")["digest"]

        def neighbours(node: Column, at: Column) -> Column:
            run = F.struct(
                F.concat_ws("", F.slice(digests, 1, at)).alias("before"), F.concat_ws("", F.slice(digests, at + 2, WIDTH)).alias("after")
            )
            steps = F.when(F.col("size") > WIDTH**k, F.concat(F.array(run), F.col("proof"))).otherwise(F.col("proof"))
            return F.struct(
                (F.col("block") * WIDTH + node["digit"]).alias("block"), steps.alias("proof"), node["digest"].alias("leaf"), node["below"].alias("below")
            )

        rows = rows.select(*[c for c in kept if c != "leaf"], F.inline(F.transform("below", neighbours)))
    return rows


def _descended(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes under the lowest tier with their proofs; ``tops`` is the last tier with the proof of each tree."""
    rows = _opened(tops)
    for tier in reversed(tiers[:-1]):
        rows = _opened(tier.drop("digest").join(rows.drop("below", "leaf", "size"), ["tree", "block"]))
    return rows


def manifest(records: DataFrame, leaf: Column, order: str, group: str, keep: list[str]) -> DataFrame:
    """The kept columns of every record with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the record's digest, mostly from ``record_digest``.  A kept column named like a result is replaced.
    ``proof`` lists the runs from the leaf up, each with the digests ``before`` and ``after`` the node, joined.
    """
    folder = work_root(records.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keep = [c for c in keep if c not in RESULTS]
    leaves = records.select(tree.alias("tree"), F.col(order).alias("order"), leaf.alias("digest"), F.struct(*keep).alias("below"))
    trees = _climbed(_ranked(leaves, ["order", "digest"], f"{folder}/leaves"), f"{folder}/trees")
    subroots = trees[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("below"))
    roots = _climbed(_ranked(subroots, ["below"], f"{folder}/subroots"), f"{folder}/root")
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    vouched = _descended(roots, roots[-1].withColumn("proof", no_proof).withColumnRenamed("digest", "root"))
    tops = trees[-1].withColumnRenamed("digest", "subroot").join(vouched.select(F.col("below").alias("tree"), "proof", "root"), "tree")
    return _descended(trees, tops).select("below.*", *RESULTS)

"""All documents whose sets of word shingles are alike, found exactly through prefix filters in several orders.

Put the tokens of all sets in one global order, any order.  If two sets share at least a part t of their
union, then the first ``n - ceil(t * n) + 1`` tokens of each, its prefix, have a token in common.  This
holds in every order, so a pair that fails in one needs no comparison.  The orders here are:

1. by hash, over all documents.  The prefixes are a little longer, so that several common tokens are needed.
   One exchange of prefix tokens leaves the few documents that can have a partner at all;
2. rare tokens first, among those documents.  Passages that many texts share come last and cause no pairs;
3. rare tokens first, with ties and frequencies broken up by another hash.

Only pairs that share a prefix token in both of the latter are compared, on their whole sets.

Equal sets count as one.  In a large group of near copies, every set is first compared with the least changed
member of its token's group, and linked sets form components.  After that only pairs from different
components are compared, and only where their sizes and sketches allow a link.  No link between components
is missed.

A shingle is five consecutive words, with A-Z as a-z; a shorter text is one shingle.  Null, empty and blank
texts have none and link with nothing.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import texts
from parley.llm.components import connected_components
from parley.plans.common import work_root

WORDS = 5
PERCENT = 80
SLICE_BYTES = 8 << 20
#: Prefix tokens in one bucket of the first exchange, about.
BUCKET_TOKENS = 1_500_000
LEAST_BUCKETS = 64
#: Words of 64 bits in the sketch of a set's common tokens.
SKETCH_WORDS = 4

PACKED = "bucket int, tokens binary, owners binary, sets binary, hits binary"


def shingle_sets(part: pa.RecordBatch) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, limits = texts.text_bytes(part.column("text"))
    hashes, before = texts.words(data, limits, fold=True)
    runs = texts.rolling(hashes, WORDS)
    sets = []
    for start, end in zip(before[:-1], before[1:]):
        if end - start >= WORDS:
            sets.append(np.unique(runs[start : end - WORDS + 1]))
        elif end > start:
            sets.append(texts.mix(texts.rolling(hashes[start:end], int(end - start)) + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    whole = texts.mix(np.array([np.bitwise_xor.reduce(texts.mix(tokens))])) + np.array([tokens.sum(dtype=np.uint64)])
    return int(texts.mix(whole).view(np.int64)[0])


def needed(size: int) -> int:
    """Tokens that the longer prefix of a set must share with other sets."""
    return 1 + size // 20


def longer_prefix(size: int) -> int:
    """With one token to spare, because a partner's size, and so its own need, may differ by one."""
    return size - -(-PERCENT * size // 100) + needed(size) + 1


def set_table(documents: DataFrame) -> DataFrame:
    """``key, n_shingles, set_key`` from ``key, text``; a document without shingles has no set key."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(part)
            keys = [set_key(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())], ["key", "n_shingles", "set_key"])

    return documents.mapInArrow(describe, "key long, n_shingles long, set_key long")


def _pack(sets: list[np.ndarray], buckets: int) -> Iterator[tuple]:
    """The prefix tokens of the distinct sets in a slice, by bucket.

    A token that several sets of the slice have is settled here: it counts as shared for each, and is sent
    once, on behalf of many.  So however common a token is, a bucket gets it once from each slice.
    """
    distinct = {set_key(s): s for s in sets if len(s)}
    if not distinct:
        return
    keys = np.array(list(distinct), np.int64)
    prefixes = [s[: longer_prefix(len(s))] for s in distinct.values()]
    tokens = np.concatenate(prefixes)
    owners = np.repeat(np.arange(len(keys), dtype=np.int32), [len(p) for p in prefixes])
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    shared = np.diff(np.append(first, len(tokens))) > 1
    inside = np.repeat(shared, np.diff(np.append(first, len(tokens))))
    hits = np.bincount(owners[inside], minlength=len(keys))
    tokens, owners = tokens[first], np.where(shared, -1, owners[first]).astype(np.int32)
    bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    limits = np.searchsorted(bucket, np.arange(buckets + 1))
    some = np.flatnonzero(hits)
    yield int(bucket[0]), b"", b"", keys[some].tobytes(), hits[some].astype(np.int64).tobytes()
    for b in np.flatnonzero(np.diff(limits)):
        part = slice(limits[b], limits[b + 1])
        present, local = np.unique(owners[part], return_inverse=True)
        if present[0] == -1:
            present, local = present[1:], local - 1
        yield int(b), tokens[part].tobytes(), local.astype(np.int32).tobytes(), keys[present].tobytes(), b""


def _count_shared(table: pa.Table) -> pa.Table:
    """Of one bucket: each set with the number of its tokens that another set has too."""
    tokens, sets, many, known, hits = [], [], [], [], []
    for row in zip(*(table.column(c).to_pylist() for c in ("tokens", "owners", "sets", "hits"))):
        found, owners, keys, counts = (np.frombuffer(x, t) for x, t in zip(row, (np.uint64, np.int32, np.int64, np.int64)))
        if len(counts):
            known.append(keys)
            hits.append(counts)
        else:
            tokens.append(found)
            many.append(owners < 0)
            sets.append(np.append(keys, 0)[owners])
    if tokens:
        token, key, several = np.concatenate(tokens), np.concatenate(sets), np.concatenate(many)
        order = np.argsort(token)
        token, key, several = token[order], key[order], several[order]
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        shared = np.logical_or.reduceat(several, first) | (np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first))
        inside = np.repeat(shared, np.diff(np.append(first, len(token)))) & ~several
        keys, counts = np.unique(key[inside], return_counts=True)
        known.append(keys)
        hits.append(counts)
    return pa.table({"set_key": pa.array(np.concatenate(known), pa.int64()), "hits": pa.array(np.concatenate(hits), pa.int64())})


def shared_prefix_tokens(documents: DataFrame, buckets: int) -> DataFrame:
    """``set_key, hits``: how many tokens of a set's longer hash-order prefix other sets have in theirs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text", SLICE_BYTES):
            rows = list(_pack(shingle_sets(part), buckets))
            if rows:
                columns = [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "tokens", "owners", "sets", "hits"])

    packed = documents.select("text").mapInArrow(pack, PACKED)
    return packed.groupBy("bucket").applyInArrow(_count_shared, "set_key long, hits long").groupBy("set_key").agg(F.sum("hits").alias("hits"))


def token_table(documents: DataFrame) -> DataFrame:
    """``key, tokens``: the whole shingle set of each document."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            sets = shingle_sets(part)
            limits = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("key"), values], ["key", "tokens"])

    return documents.mapInArrow(tokens, "key long, tokens array<long>")


def rare_first_prefixes(sets: DataFrame) -> DataFrame:
    """``ordering, token, key, n, alone, sketch_0...``: each set's prefix in two orders, rare tokens first.

    Tokens of one set only come first of all.  They match nothing and are left out, and a set whose whole
    prefix consists of them drops out.  ``alone`` counts them.  The sketch has a bit for each of many classes
    of the other tokens, set where the set has an odd number of them.
    """
    tokens = sets.select("key", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("frequency")).filter("frequency > 1")
    bit = F.expr("shiftleft(1L, cast(token & 63 AS int))")
    word = F.pmod(F.shiftright("token", 6), F.lit(SKETCH_WORDS))
    sketch = [F.coalesce(F.bit_xor(F.when(word == k, bit)), F.lit(0)).cast("long").alias(f"sketch_{k}") for k in range(SKETCH_WORDS)]
    shared = tokens.join(common, "token").groupBy("key", "n").agg(F.collect_list(F.struct("frequency", "token")).alias("shared"), *sketch)
    shared = shared.withColumn("alone", F.col("n") - F.size("shared"))
    left = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - F.col("alone")

    def prefix(number: int, rank: Column) -> Column:
        ranked = F.sort_array(F.transform("shared", lambda s: F.struct(rank(s).alias("rank"), F.xxhash64(F.lit(number), s["token"]).alias("tie"), s["token"].alias("token"))))
        return F.transform(F.slice(ranked, 1, F.col("left").cast("int")), lambda s: F.struct(F.lit(number).alias("ordering"), s["token"].alias("token")))

    orders = F.concat(prefix(0, lambda s: s["frequency"]), prefix(1, lambda s: F.floor(F.log2(s["frequency"]))))
    kept = ["key", "n", "alone", *(f"sketch_{k}" for k in range(SKETCH_WORDS))]
    return shared.withColumn("left", left).filter("left > 0").select(*kept, F.inline(orders))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are alike, by their whole intersection."""
    one = sets.select(F.col("key").alias("a"), F.col("tokens").alias("a_tokens"))
    other = sets.select(F.col("key").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - both
    return pairs.join(one, "a").join(other, "b").filter(100 * both >= PERCENT * union).select("a", "b")


def can_link(one: str, other: str) -> Column:
    """Whether two sets may be alike, from their sizes, lone tokens and sketches alone.

    Lone tokens, and classes of common ones whose parity differs, stand for tokens that one set lacks.
    Alike sets lack at most ``(1 - t) / (1 + t)`` of the sum of their sizes from each other.
    """
    differ = F.col(f"{one}.alone") + F.col(f"{other}.alone")
    for k in range(SKETCH_WORDS):
        differ = differ + F.bit_count(F.col(f"{one}.sketch_{k}").bitwiseXOR(F.col(f"{other}.sketch_{k}")))
    return differ * (100 + PERCENT) <= (F.col(f"{one}.n") + F.col(f"{other}.n")) * (100 - PERCENT)


def first_links(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between a set and the one with fewest lone tokens that shares one of its rarest tokens."""
    fields = [c for c in prefixes.columns if c not in ("ordering", "token", "alone", "key")]
    heads = prefixes.groupBy("ordering", "token").agg(F.min(F.struct("alone", "key", *fields)).alias("head"), F.count(F.lit(1)).alias("members"))
    heads = heads.filter("members > 1").select("ordering", "token", "head.*").alias("a")
    same = (F.col("a.ordering") == F.col("b.ordering")) & (F.col("a.token") == F.col("b.token"))
    pairs = prefixes.alias("b").join(heads, same & (F.col("a.key") != F.col("b.key")) & can_link("a", "b"))
    return linked(pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct(), sets)


def links_across(prefixes: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets of different components that share a prefix token in every order."""
    placed = prefixes.join(components.select(F.col("node").alias("key"), "component"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    group = ["ordering", "token"]
    several = placed.groupBy(*group).agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select(*group)
    open_sets = placed.join(several, group)
    same = (F.col("a.ordering") == F.col("b.ordering")) & (F.col("a.token") == F.col("b.token"))
    pairs = open_sets.alias("a").join(open_sets.alias("b"), same & (F.col("a.component") < F.col("b.component")) & can_link("a", "b"))
    agreed = pairs.groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b")).agg(F.bit_or(F.col("a.ordering") + 1).alias("orders"))
    return linked(agreed.filter("orders = 3").select("a", "b"), sets)


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``: a row per document, with the smallest key reachable over links."""
    spark = documents.sparkSession
    folder = work_root(spark, "jaccard")
    documents = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    set_table(documents).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    heads = described.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("key").alias("head"), F.first("n_shingles").alias("n"))
    tokens = described.agg(F.sum("n_shingles")).first()[0] or 0
    hits = shared_prefix_tokens(documents, max(LEAST_BUCKETS, tokens // (4 * BUCKET_TOKENS)))
    chosen = heads.join(hits, "set_key").filter(F.col("hits") >= 1 + F.floor(F.col("n") / 20)).select(F.col("head").alias("key"))
    token_table(documents.join(chosen, "key", "left_semi")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    rare_first_prefixes(sets).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    first_links(prefixes, sets).write.parquet(f"{folder}/links/part=1")
    connected_components(spark.read.parquet(f"{folder}/links/part=1")).write.parquet(f"{folder}/components")
    components = spark.read.parquet(f"{folder}/components")
    links_across(prefixes, components, sets).write.parquet(f"{folder}/links/part=2")
    across = spark.read.parquet(f"{folder}/links/part=2")
    if not across.isEmpty():
        components = connected_components(across.unionAll(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    placed = heads.join(components, F.col("head") == F.col("node"), "left").select("set_key", F.coalesce("component", "head").alias("component_id"))
    return described.join(placed, "set_key", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of alike documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, all columns whatever their names, without those that have a smaller one in their component."""
    later = similar_documents(documents).filter("component_id < doc_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)

"""Mix sources to target weights by drawing how often each document repeats.

A source that should fill more of the mix than it does has a repetition rate above 1, one that should
fill less a rate below 1.  Each document draws its number of copies from a Poisson distribution with its
source's rate, by inverting the distribution at a chance that a hash of the document's key gives.  A rerun
therefore repeats the same documents on any cluster.  The copies are then shuffled across the whole mix.

Amounts are characters of text.  Documents of a source without a target (of a null source
too, unless it is listed) appear once.
Null and empty texts weigh nothing and repeat at their source's rate.  Rows with equal keys repeat alike.
An empty table gives an empty mix.  Columns named ``copy`` or ``rate`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.plans.common import work_root

#: A draw for a higher rate is the sum of several draws, so that exp(-rate) stays exact.
RATE_OF_ONE_DRAW = 100.0
#: Sources up to which their rates are sent to the documents; more are joined through a shuffle.
BROADCAST_SOURCES = 100_000
FLATTENING = 0.5


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number from 0 up to 1 that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") / float(1 << 53)


def cumulative_poisson(rate: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events, until a double cannot tell them from 1."""
    steps = F.sequence(F.lit(1), F.ceil(rate + F.sqrt(rate) * 10 + 25).cast("int"))
    none = F.struct(F.exp(-rate).alias("term"), F.array(F.exp(-rate)).alias("chances"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(term.alias("term"), F.concat(state["chances"], F.array(F.element_at(state["chances"], -1) + term)).alias("chances"))

    return F.aggregate(steps, none, step)["chances"]


def poisson_quantile(chances: Column, chance: Column) -> Column:
    """The least k whose cumulative chance exceeds ``chance``."""
    return F.size(F.filter(chances, lambda c: c <= chance))


def source_amounts(documents: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Characters of each source: ``source, amount``."""
    return documents.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("amount"))


def flattened_targets(amounts: DataFrame, power: float = FLATTENING) -> DataFrame:
    """Targets (``source, weight``) that lift small sources: each amount to a power below 1."""
    return amounts.select("source", F.pow("amount", F.lit(power)).alias("weight"))


def repetition_rates(amounts: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, rate`` for the sources with a target.

    Weights are relative.  The listed sources share the part of the mix that they hold now, so the size of
    the mix stays the same.  A source without text has no rate.
    """
    targets = targets.groupBy(F.col("source").alias("target")).agg(F.sum("weight").cast("double").alias("weight"))
    listed = amounts.join(targets, F.col("source").eqNullSafe(F.col("target"))).filter("amount > 0 AND weight >= 0")
    total = listed.agg(F.sum("amount").alias("all_amount"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") * F.col("all_amount") / (F.col("all_weight") * F.col("amount"))
    return listed.crossJoin(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def repeated(documents: DataFrame, rates: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Each document as one column ``record``, repeated by its source's rate and shuffled, with ``copy`` (from 0) and ``rate``."""
    rates = rates.select(F.col("source").alias("rated_source"), "rate", F.greatest(F.ceil(F.col("rate") / RATE_OF_ONE_DRAW), F.lit(1)).cast("int").alias("draws"))
    rates = rates.withColumn("chances", cumulative_poisson(F.col("rate") / F.col("draws")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    records = documents.select(F.struct("*").alias("record"), F.col(key).alias("key"), F.col(source).alias("source"))
    rated = records.join(rates, F.col("source").eqNullSafe(F.col("rated_source")), "left")
    draws = F.sequence(F.lit(1), F.col("draws"))
    drawn = F.aggregate(draws, F.lit(0), lambda total, n: total + poisson_quantile(F.col("chances"), uniform(seed, n, "key")))
    counted = rated.select("record", "key", F.coalesce("rate", F.lit(1.0)).alias("rate"), F.coalesce(drawn, F.lit(1)).alias("copies")).filter("copies > 0")
    copies = counted.select("record", "key", "rate", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    # Rows go to a partition and a place in it by the same hash, so copies and sources are spread evenly.
    order = copies.withColumn("place", F.xxhash64(F.lit(seed), "key", "copy"))
    return order.repartition("place").sortWithinPartitions("place").select("record", "copy", "rate")


def mixed(documents: DataFrame, rates: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The columns of the mix of ``repeated``, with ``rate`` and ``copy`` in the place of any the documents had."""
    own = [F.col("record")[c].alias(c) for c in documents.columns if c not in ("copy", "rate")]
    return repeated(documents, rates, seed, key, source).select(*own, "rate", "copy")


def flattened_rates(documents: DataFrame) -> DataFrame:
    """Rates that lift small sources; the amounts they rest on are counted once and stored."""
    spark = documents.sparkSession
    folder = work_root(spark, "mixing")
    source_amounts(documents).write.parquet(f"{folder}/amounts")
    amounts = spark.read.parquet(f"{folder}/amounts")
    return repetition_rates(amounts, flattened_targets(amounts))


def to_flattened_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """``mixed`` with targets that lift small sources."""
    return mixed(documents, flattened_rates(documents), seed)


def only_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The same mix with the columns of the documents alone, whatever their names."""
    return repeated(documents, flattened_rates(documents), seed).select("record.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mix: every copy of every document drawn, with its text."""
    return to_flattened_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

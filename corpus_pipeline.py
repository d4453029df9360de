"""From raw documents to a sharded training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of the tables,
and returns a DataFrame.  Its rows are stored as Parquet and read again for the next stage.  All stages
but the last return the columns of the documents.

    from corpus_pipeline import run
    shards = run(spark, "/data/corpus")  # holds documents.parquet, labels.parquet, benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.llm import decontamination, jaccard, mixing, sharding, toxicity
from parley.plans.common import work_root

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    lexicon = toxicity.learn_from_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of alike ones."""
    return jaccard.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, shuffled."""
    return mixing.only_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard, in shards of near-equal bytes."""
    return sharding.shard_records(docs, ["doc_id"], "text", SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    folder = work_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Small document tables for the tests; all texts are made up."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def documents(spark, texts, partitions=3, sources=("a", "b", None)):
    """One document per text, numbered from 0, spread over a few partitions."""
    rows = [(k, t, "en", sources[k % len(sources)], None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)


def stored(spark, folder, **tables):
    """Writes DataFrames as the Parquet tables of a folder and returns the folder."""
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder

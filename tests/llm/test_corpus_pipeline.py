from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, stored


def test_stages_keep_clean_documents_and_columns(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        last = number == len(corpus_pipeline.STAGES) - 1
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns if not last else {"shard", *columns} <= set(docs.columns)
        assert docs.count() >= 0.75 * before, name
        before = docs.count()
    assert docs.agg(F.max("shard")).first()[0] == corpus_pipeline.SHARDS - 1


def test_columns_of_any_name_pass_unchanged(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = (
        "toxic_weight", "n_folded", "scored_text", "folded_text", "later_id", "leaking_id", "draws", "chances", "rated_source", "copies", "copy", "rate",
        "place", "record", "key", "set_key", "component_id", "item_id", "edits", "virtual_slot_bytes",
    )
    clashing = docs.select(*[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in names], *docs.columns)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, clashing, folder).write.parquet(f"{scratch}/{number}")
        clashing = spark.read.parquet(f"{scratch}/{number}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert clashing.columns == [*names, *docs.columns], name
        assert clashing.filter(" OR ".join(f"NOT `{n}` <=> concat('{n} of ', doc_id)" for n in names)).count() == 0, name
    assert clashing.count() > 100


def test_empty_tables(spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = stored(spark, f"{scratch}/t", documents=documents(spark, []), labels=labels, benchmark=benchmark)
    assert corpus_pipeline.run(spark, folder).count() == 0

import random

from pyspark.sql import functions as F

from parley.llm import toxicity
from tests.llm.rows import documents


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.join(labels, "doc_id").filter("held_out").select("score", "predicted", "toxic").collect()
    toxic = [r for r in rows if r.toxic == 1]
    clean = [r for r in rows if r.toxic == 0]
    # About one toxic label in ten has no insult in its text at all.
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_disguises_exceptions_and_odd_texts(spark):
    # Insults and their disguised spellings are made up for the test.
    texts = [
        "you idiot", "you 1d10t", "you іdіоt", "you id​iot", "IDIOTS!", "nonidiot", "trash", "a trash can", "", None, "nothing here",
        "word " * 100_000 + "idiot",
    ]
    weights = {toxicity._fold("idiot"): 2.0, toxicity._fold("trash"): 1.0}
    found = {r.doc_id: r.toxic_weight for r in toxicity.match_lexicon(documents(spark, texts), "text", weights).collect()}
    assert found == {0: 2, 1: 2, 2: 2, 3: 2, 4: 2, 5: 0, 6: 1, 7: 0, 8: 0, 9: 0, 10: 0, 11: 2}


def test_many_exceptions_take_linear_time():
    excepted = [(10 * k, 10 * k + 9) for k in range(100_000)] + [(5, 30)]
    hits = [(10 * k + d, 10 * k + d + 4, 1.0) for k in range(100_000) for d in (0, 7)]
    left = toxicity._outside(hits, excepted)
    assert left == [h for h in hits if h[0] % 10 == 7 and not 5 <= h[0] <= 26]


def test_folding_is_the_same_in_a_column_and_for_a_word(spark):
    word = "".join(toxicity.LOOKALIKES.values()) + "ABCxyzß"
    assert spark.range(1).select(toxicity.folded(F.lit(word))).first()[0] == toxicity._fold(word)


def test_filter_keeps_clean_rows_and_all_columns(spark, scratch):
    # Made-up texts; the insult marks the toxic ones.
    draw = random.Random(1)
    plain = [" ".join(draw.choice(("river", "stone", "house", "green")) + str(draw.random()) for _ in range(30)) for _ in range(120)]
    texts = [f"{t} scum scum scum" if k % 3 == 0 else t for k, t in enumerate(plain)] + [None, ""]
    frame = documents(spark, texts)
    labels = frame.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("toxic"), F.lit(None).cast("int").alias("quality"))
    lexicon = toxicity.learn_from_tables(frame, labels)
    kept = toxicity.without_toxic(frame, lexicon)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(texts) if "scum" not in (t or "")}
    none = toxicity.learn_from_tables(frame, labels.limit(0))
    assert toxicity.scored(frame, none).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.without_toxic(frame.limit(0), lexicon).count() == 0

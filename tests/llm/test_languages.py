"""The languages of these tests are made up, but for those of the tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from parley.llm import languages, texts
from parley.llm.toxicity import held_out


def made_up(spark, names, count=60, seed=1):
    """Texts in invented languages, each with syllables of its own, as (doc_id, text, lang)."""
    draw = random.Random(seed)
    syllables = {name: ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=3)) for _ in range(25)] for name in names}
    rows = []
    for k in range(count * len(names)):
        name = names[k % len(names)]
        words = ["".join(draw.choices(syllables[name], k=draw.randint(1, 3))) for _ in range(draw.randint(20, 80))]
        rows.append((k, " ".join(words).capitalize() + ".", name))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = languages.document_languages(spark, f"{data_root}/sf0.1")
    right = found.join(documents, "doc_id").filter("held_out").groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"))
    shares = {r.lang: r.share for r in right.collect()}
    assert len(shares) == 4 and min(shares.values()) >= 0.98
    assert found.count() == documents.count()


def test_many_languages_have_distant_codewords_and_are_told_apart(spark):
    codes = languages.codewords(12)
    apart = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(12, dtype=bool)]
    assert apart.min() >= codes.shape[1] / 3
    frame = made_up(spark, [f"l{k}" for k in range(12)])
    model = languages.learn_languages(frame.filter(~held_out("doc_id")))
    rows = languages.classified(frame, model).join(frame, "doc_id").filter(held_out("doc_id"))
    assert rows.filter("lang = lang_pred").count() >= 0.98 * rows.count()


def test_wrong_answers_to_single_bits_are_corrected():
    codes = languages.codewords(5)
    model = languages.LanguageCodes(tuple("abcde"), codes, np.eye(codes.shape[1]), np.zeros(codes.shape[1]), np.ones(codes.shape[1]))
    for bits in range(4):
        answers = np.repeat(codes, 20, axis=0) * 4.0
        for row in answers:
            row[np.random.default_rng(bits).permutation(codes.shape[1])[:bits]] *= -1
        assert (model.chances(answers).argmax(axis=1) == np.repeat(np.arange(5), 20)).all()


def test_mixed_texts_are_ambiguous(spark):
    frame = made_up(spark, ["x", "y"])
    model = languages.learn_languages(frame)
    one, other = (frame.filter(F.col("lang") == name).select("text").first()[0] for name in "xy")
    # The same number of letters from each language.
    length = min(len(one), len(other))
    mixed = spark.createDataFrame([(1, one), (2, one[:length] + " " + other[:length])], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.classified(mixed, model).collect()}
    assert not found[1].ambiguous and found[1].lang_pred == "x" and found[1].second == "y"
    assert found[2].score < found[1].score


def test_profiles_of_long_texts_do_not_depend_on_slices(monkeypatch):
    data, limits = np.frombuffer("ab é cd. ef".encode() * 50, np.uint8), np.array([0, 0, 7, 100, 600])
    whole = languages._profiles(data, limits)
    monkeypatch.setattr(texts, "SLICE_BYTES", 16)
    assert np.allclose(whole, languages._profiles(data, limits))
    assert np.allclose((whole**2).sum(axis=1), [0, 1, 1, 1])


def test_odd_texts_and_labels(spark):
    known = made_up(spark, ["x", "y"])
    rows = [(None, None), (1, ""), (2, "123 | 456"), (2, "123 | 456"), (3, "ж"), (4, "word " * 300_000), (5, "A")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("clash")).withColumn("score", F.lit("clash"))
    found = languages.classified(frame, languages.learn_languages(known)).collect()
    assert len(found) == 7 and all(0 <= r.score <= 1 for r in found)
    assert sorted(str(r.doc_id) for r in found if r.lang_pred == "und") == ["1", "2", "2", "None"]
    single = languages.learn_languages(known.filter("lang = 'x'"))
    assert {r.lang_pred for r in languages.classified(frame, single).collect()} == {"x", "und"}
    none = languages.learn_languages(known.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score, r.second) for r in languages.classified(frame, none).collect()} == {("und", 0, None)}
    assert languages.classified(frame.limit(0), single).count() == 0

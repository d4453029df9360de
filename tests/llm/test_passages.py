import hashlib
import random
import re

from pyspark.sql import functions as F

from parley.llm import passages
from tests.llm.rows import documents


def expected(rows):
    """Every run of thirteen words looked up by itself."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    first = {}
    for k in sorted(words):
        for j in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][j : j + 13]), k)
    out = {}
    for k, w in words.items():
        gone = {j + d for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < k for d in range(13)}
        out[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def test_removed_words_equal_a_lookup_of_every_run(spark):
    draw = random.Random(9)
    pool = [[str(draw.randrange(10**6)) for _ in range(n)] for n in (12, 13, 14, 19, 20, 60, 200)]
    texts = [None, "", " \n", "é 漢", "same " * 100, "same " * 12, "same " * 13]
    for _ in range(120):
        words = []
        for _ in range(draw.randint(1, 5)):
            piece = draw.choice(pool)
            start = draw.randrange(len(piece))
            words += piece[start:] if draw.random() < 0.5 else [str(draw.random()) for _ in range(draw.randint(1, 30))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[20]] * 30 + [" ".join(str(k) for k in range(40_000))]
    draw.shuffle(texts)
    frame = documents(spark, texts, 5).withColumn("key", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.without_repeated_passages(frame).collect()}
    assert got == expected(enumerate(texts))
    assert passages.without_repeated_passages(frame.limit(0)).count() == 0


def test_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        want = {k: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for k, (n, gone, text) in expected(rows).items()}
        assert {r.doc_id: tuple(r)[1:] for r in passages.document_passages(spark, f"{data_root}/{folder}").collect()} == want

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from parley.llm import repeats
from tests.llm.rows import documents


def expected(rows):
    """Every string of the length counted by itself."""
    size = repeats.LENGTH
    data = [(k, (t or "").encode()) for k, t in rows]
    count = Counter(d[j : j + size] for _, d in data for j in range(len(d) - size + 1))
    out = []
    for k, d in data:
        gone, to = bytearray(len(d)), 0
        for j in range(len(d) - size + 1):
            if count[d[j : j + size]] > 1:
                gone[max(to, j) : j + size] = b"\1" * (j + size - max(to, j))
                to = j + size
        left = bytes(b for b, g in zip(d, gone) if not g)
        out.append((k, len(d), sum(gone), sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone)), left))
    return sorted(out)


def test_removed_bytes_equal_a_count_of_every_string(spark):
    draw = random.Random(4)
    letters = "abcdefgh é\n漢"
    pool = ["".join(draw.choice(letters) for _ in range(n)) for n in (150, 399, 400, 401, 500, 900, 2500)]
    texts = [None, "", "short", "a" * 399, "a" * 400, "a" * 401, "b" * 2000, "ab" * 700, "x" * 400, "y" * 400, "y" * 400]
    for _ in range(90):
        text = ""
        for _ in range(draw.randint(1, 5)):
            piece = draw.choice(pool)
            start = draw.randrange(len(piece)) if draw.random() < 0.5 else 0
            text += piece[start:] if draw.random() < 0.6 else "".join(draw.choice(letters) for _ in range(draw.randint(1, 300)))
        texts.append(text)
    texts += [texts[30]] * 20
    draw.shuffle(texts)
    frame = documents(spark, texts, 5).withColumn("part", F.lit("clash"))
    assert sorted(tuple(r) for r in repeats.without_repeats(frame).collect()) == expected(enumerate(texts))
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        want = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected(rows)]
        assert sorted(tuple(r) for r in repeats.document_repeats(spark, f"{data_root}/{folder}").collect()) == want

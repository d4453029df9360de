import random
import re

from pyspark.sql import functions as F

from parley.llm import jaccard
from parley.llm.components import connected_components
from tests.llm.rows import documents


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Every pair compared."""
    sets = [shingles(t) for t in texts]
    head = list(range(len(texts)))

    def find(k):
        while head[k] != k:
            k = head[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                head[y] = x
    return {k: (len(sets[k]), find(k)) for k in range(len(texts))}


def varied(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = str(draw.random())
    return " ".join(words)


def test_links_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "a b", "A B", "a b c", "a b c d e", "a b c d e f", "Ä b c d e", "ä b c d e"]
    passage = [str(draw.random()) for _ in range(40)]
    for size in (20, 60, 150):
        for _ in range(8):
            base = [str(draw.random()) for _ in range(size)]
            texts += [varied(draw, base, draw.randrange(1 + size // 15)) for _ in range(draw.randint(1, 12))]
            texts.append(" ".join(base + passage))
    base = [str(draw.random()) for _ in range(100)]
    texts += [varied(draw, base, 1 + k % 4) for k in range(150)]
    texts += ["repeat " * 500, "repeat " * 5, " ".join(base)] * 2
    draw.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents(spark, texts, 5)).collect()}
    assert got == components(texts)


def test_tables_with_odd_rows(spark, data_root):
    for folder in ("sf0.001", "odd"):
        frame = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        rows = sorted((r.doc_id, r.text) for r in frame.collect())
        want = {rows[k][0]: (n, rows[c][0]) for k, (n, c) in components([t for _, t in rows]).items()}
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame).collect()} == want


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    frame = documents(spark, [text, "another text", text + " x", None, None, "", text]).withColumn("component_id", F.lit("clash"))
    kept = jaccard.one_of_each(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {0, 1, 3, 4, 5}
    assert jaccard.one_of_each(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7), (3, 2), (2, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 500 for k in range(500, 560)}, 2: 2, 3: 2}

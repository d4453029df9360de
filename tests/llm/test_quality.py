import re
from collections import Counter

from parley.llm import quality
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The measurements of one text, word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    inside = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
        len(inside), sum(a == b for a, b in zip(words, words[1:])),
    )


TEXTS = [
    None, "", " \n\t ", "one", "é ü 漢字 a", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\nx \nx", "x\r\ny\r\nx\r\n", "\x0bword\x0cword\x1cword",
    "line one here\nline one here\nother | <b> $5 & #1", "end with break\n", "the same five words here and the same five words here", "w " * 3000,
    "ab cd", "ab cd", "long" * 50_000,
]


def test_measurements_equal_a_word_by_word_count(spark):
    rows = quality.measurements(documents(spark, TEXTS)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {k: counted(t) for k, t in enumerate(TEXTS)}


def test_measurements_of_the_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        frame = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        want = sorted((r.doc_id, *counted(r.text)) for r in frame.collect())
        assert sorted(tuple(r) for r in quality.measurements(frame).collect()) == want


def test_failure_bits_policies_and_ablations(spark):
    clean = " ".join(f"word{k}" for k in range(40))
    texts = [clean, "few words", clean.replace(" ", " # "), "same " * 40, None]
    ledger = quality.ledger(documents(spark, texts).withColumnRenamed("n_chars", "failures")).cache()
    assert {r.doc_id for r in ledger.filter(quality.passes("web-1")).collect()} == {0}
    assert {r.doc_id for r in ledger.filter(quality.passes("base-1")).collect()} == {0, 2}
    alone = {r.rule: (r.failed, r.rejected_by_it_alone) for r in quality.ablations(ledger, "web-1").collect()}
    assert alone["few_words"] == (2, 2) and alone["symbols"] == (1, 1)
    assert alone["repeated_passages"] == (1, 0) and alone["echoed_words"] == (1, 0)


def test_no_documents(spark):
    assert quality.ledger(documents(spark, [])).count() == 0

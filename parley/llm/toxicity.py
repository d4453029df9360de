"""Toxicity scores from a weighted lexicon, robust to disguised spelling.

Texts are folded first: look-alike letters of other alphabets, accents and digits standing for letters
all become one plain letter, and invisible characters vanish.  An Aho-Corasick automaton then finds
every lexicon entry, the stem of a word, in one pass over the whole text.  A word inside an exception phrase
("trash can") does not count.  The weights found, alone and relative to the text's length, give the score.

Lexicon and scale are learned from labelled documents: a sample of at most ``SAMPLE`` of them, drawn by
a hash of the key.  All texts are scored, in full.  A null or empty text has no matches and gets the score of
a text without any; repeated rows score alike.  Without a label of each kind, nothing can be learned and
every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the lexicon is learned from, at most.
SAMPLE = 10_000
#: Stems in the lexicon, at most, their lengths, and the share of toxic sample texts that must have each.
LEXICON_STEMS = 500
STEM_LENGTHS = range(4, 10)
LEAST_SUPPORT = 0.02
#: Toxic texts that must have a stem, however small the sample: fewer could share one by chance.
LEAST_TEXTS = 5
LEAST_WEIGHT = 1.5

#: What readers take for the same letter; the last group, of invisible characters, is removed.
LOOKALIKES = {
    "a": "@4àáâãäåаα",
    "b": "8вβ",
    "c": "çсϲ",
    "e": "3èéêëеε",
    "h": "нһ",
    "j": "јϳ",
    "k": "кκ",
    "l": "1iìíîïіιӏı",
    "m": "м",
    "n": "ñո",
    "o": "0òóôõöøоοσ",
    "p": "рρ",
    "s": "$5ѕ",
    "t": "7тτ",
    "u": "ùúûüυս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "ýÿуγ",
    "": "­​‌‍⁠﻿",
}

#: Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTION_PHRASES = (
    "class clown", "clown fish", "idiot proof", "loser bracket", "pathetic fallacy", "pond scum",
    "soap scum", "trash bag", "trash bin", "trash can", "trash collection",
)


def folded(text: str | Column) -> Column:
    """The text in lower case with every look-alike replaced by its plain letter; '' for null."""
    like = "".join(LOOKALIKES.values())
    plain = "".join(letter * len(others) for letter, others in LOOKALIKES.items())
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), like, plain)


def _fold(word: str) -> str:
    return word.lower().translate({ord(o): letter for letter, others in LOOKALIKES.items() for o in others})


@dataclass(frozen=True)
class Lexicon:
    """Folded stems with their weights, and the scale that turns matches into a score."""

    weights: dict[str, float]
    intercept: float
    amount: float
    density: float

    def score(self) -> Column:
        """The score from the columns of ``match_lexicon``, from 0 to 1."""
        amount, density = _features()
        return 1 / (1 + F.exp(-(F.lit(self.intercept) + amount * self.amount + density * self.density)))


def _features() -> tuple[Column, Column]:
    """Weight found, damped, and weight found per 100 characters."""
    return F.log1p("toxic_weight"), F.log1p(F.lit(100.0) * F.col("toxic_weight") / F.greatest("n_folded", F.lit(1)))


def _outside(hits: list[tuple[int, int, float]], excepted: list[tuple[int, int]]) -> list[tuple[int, int, float]]:
    """The hits (start, end, weight) that do not lie within one of the excepted places."""
    excepted = sorted(excepted)
    starts = [start for start, _ in excepted]
    # How far the exceptions that begin up to each one reach.
    reach = [0, *accumulate((end for _, end in excepted), max)]
    return [hit for hit in hits if hit[1] > reach[bisect_right(starts, hit[0])]]


def match_lexicon(documents: DataFrame, text: str, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTION_PHRASES) -> DataFrame:
    """Replaces a text column by ``toxic_weight`` (summed over matches), ``toxic_matches`` and ``n_folded``.

    A match begins where a word begins; no entry may be the beginning of another.
    """
    kept = [c for c in documents.columns if c != text]
    schema = documents.select(*kept).schema
    for name, kind in (("toxic_weight", "double"), ("toxic_matches", "long"), ("n_folded", "long")):
        schema = schema.add(name, kind)
    phrases = {_fold(p): None for p in exceptions}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for entry, weight in {**weights, **phrases}.items():
            automaton.add_word(entry, (len(entry), weight))
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            found = []
            for body in batch.column("folded_text").to_pylist():
                hits: list[tuple[int, int, float]] = []
                excepted: list[tuple[int, int]] = []
                for last, (length, weight) in automaton.iter(body) if len(automaton) else ():
                    start, end = last - length + 1, last + 1
                    if start and body[start - 1].isalpha():
                        continue
                    if weight is None:
                        excepted.append((start, end))
                    else:
                        hits.append((start, end, weight))
                if excepted:
                    hits = _outside(hits, excepted)
                found.append((sum(h[2] for h in hits), len(hits), len(body)))
            weight, matches, length = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(weight, pa.float64()), pa.array(matches, pa.int64()), pa.array(length, pa.int64())],
                schema.names,
            )

    return documents.select(*kept, folded(text).alias("folded_text")).mapInArrow(match, schema)


def _stems(found: list[tuple[str, float, float]]) -> dict[str, float]:
    """The most telling of the stems (stem, weight, evidence), none of them the beginning of another."""
    chosen: dict[str, float] = {}
    for stem, weight, _ in sorted(found, key=lambda f: (-f[2], -len(f[0]), f[0])):
        if len(chosen) < LEXICON_STEMS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen[stem] = weight
    return chosen


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(features)), features])
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (labels - p) - penalty * b
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(b)), slope)
    return b


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label") -> Lexicon:
    """Stems that mark toxic texts, weighted by their log-odds, from at most ``SAMPLE`` labelled texts (1 or 0).

    Equal texts count once, so that a much-copied text cannot bring its own vocabulary into the lexicon.
    """
    sample = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
    sample = sample.dropDuplicates(["text"]).persist()
    try:
        kinds = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        toxic, clean = kinds.get(1.0, 0), kinds.get(0.0, 0)
        if not toxic or not clean:
            share = min(max(toxic / max(1, toxic + clean), 1e-6), 1 - 1e-6)
            return Lexicon({}, log(share / (1 - share)), 0.0, 0.0)
        words = sample.select("label", F.monotonically_increasing_id().alias("id"), F.explode(F.array_distinct(F.split(folded("text"), r"[^\p{L}]+"))).alias("word"))
        beginnings = F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_LENGTHS]))
        stems = words.filter(F.length("word") >= STEM_LENGTHS[0]).select("label", "id", F.explode(beginnings).alias("stem")).distinct()
        counted = stems.groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
        telling = (
            counted.filter(F.col("toxic") >= max(LEAST_TEXTS, LEAST_SUPPORT * toxic))
            .select("stem", weight.alias("weight"), (weight * F.col("toxic")).alias("evidence"))
            .filter(F.col("weight") >= LEAST_WEIGHT)
            .orderBy(F.desc("evidence"), "stem")
            .limit(LEXICON_STEMS * len(STEM_LENGTHS))
        )
        weights = _stems([tuple(row) for row in telling.collect()])
        rows = np.array(match_lexicon(sample, "text", weights).select("label", *_features()).collect(), float)
        return Lexicon(weights, *(float(c) for c in _fit(rows[:, 1:], rows[:, 0])))
    finally:
        sample.unpersist()


def held_out(key: str) -> Column:
    """Marks the fifth of all keys whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def learn_from_tables(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from the ``toxic`` labels of documents outside the held-out fifth.

    The sampled labels are at most ``sample`` rows of two numbers, so they are sent to the documents.
    """
    chosen = (
        labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .filter(~held_out("doc_id"))
        .select("doc_id", F.col("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def scored(documents: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key with ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and what was matched."""
    found = match_lexicon(documents.select(key, text), text, lexicon.weights)
    return found.withColumn("score", lexicon.score()).select(
        key, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_matches", "toxic_weight"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    lexicon = learn_from_tables(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored(documents, lexicon).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "toxic_matches")


def without_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents, all columns whatever their names, whose text scores below 0.5."""
    rows = documents.select(F.struct("*").alias("record"), F.col("text").alias("scored_text"))
    return match_lexicon(rows, "scored_text", lexicon.weights).filter(lexicon.score() < 0.5).select("record.*")

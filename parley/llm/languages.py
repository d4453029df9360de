"""The language of each text, by classifiers that each decide one bit of a language's codeword.

Every language has a codeword, a row of ones and minus ones.  Each bit splits the languages in two, and a
linear classifier over byte n-grams of the whole text tells the two sides apart.  The codewords differ in so many bits that
some wrong answers do no harm: the language is the one whose codeword loses least against all answers, with each
bit weighted by how reliable it was on the texts it was learned from.  Where the second language loses
little more than the first, the text is marked as ambiguous.

The classifiers are learned from about ``SAMPLE`` labelled texts, the same number for each language as far as there are
enough; equal texts count once.  All texts are classified, in full.  A null text, or one without a letter, has the
language ``UNKNOWN`` and score 0, as has every text if no label is known.  With a single known language, every other text has it.
Repeated rows are judged alike; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import texts
from parley.llm.toxicity import held_out

UNKNOWN = "und"
#: Labelled texts to learn from, over all languages.
SAMPLE = 3_000
#: N-grams of one to this many bytes, hashed into so many features.
LONGEST_GRAM = 3
FEATURE_BITS = 12
#: Texts whose features are held at once.
ROWS_AT_ONCE = 256
#: A text is ambiguous where the second language has this share of the first one's probability, or more.
AMBIGUOUS_SHARE = 0.25

_LETTER = np.arange(256) >= 0x80
_LETTER[[*b"abcdefghijklmnopqrstuvwxyz"]] = True
_CLEANED = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint32)


def _profiles(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """A row per text: the square roots of its shares of hashed n-grams, so that every row has length one.

    Everything but letters counts as blank, and n-grams with two blanks in a row are left out.
    """
    n_texts = len(limits) - 1
    counts = np.zeros(n_texts << FEATURE_BITS)
    for at in range(0, len(data), texts.SLICE_BYTES):
        # N-grams that begin in this slice may end a little beyond it.
        cleaned = _CLEANED[data[at : at + texts.SLICE_BYTES + LONGEST_GRAM - 1]]
        lengths = np.diff(np.clip(limits, at, at + len(cleaned)))
        owner = np.repeat(np.arange(n_texts, dtype=np.int64) << FEATURE_BITS, lengths)
        blank = cleaned == 0x20
        gram, usable = cleaned, ~blank
        for n in range(1, min(LONGEST_GRAM, len(cleaned)) + 1):
            if n > 1:
                gram = (gram[:-1] << np.uint32(8)) | cleaned[n - 1 :]
                pair = ~(blank[n - 2 : -1] & blank[n - 1 :])
                usable = pair if n == 2 else usable[:-1] & pair
            whole = np.flatnonzero((usable & (owner[: len(gram)] == owner[n - 1 :]))[: texts.SLICE_BYTES])
            feature = ((gram[whole] + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(owner[whole] + feature, minlength=len(counts))
    rows = counts.reshape(n_texts, -1)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of all batches with the profiles of their column ``text``, a bounded number at a time."""
    for part in texts.slices(batches, "text"):
        for start in range(0, part.num_rows, ROWS_AT_ONCE):
            rows = part.slice(start, ROWS_AT_ONCE)
            yield rows, _profiles(*texts.text_bytes(rows.column("text")))


def codewords(languages: int) -> np.ndarray:
    """A row of ones and minus ones per language.

    Up to five languages have every way to split them as a bit.  More have random halves, the best of a
    hundred draws by the least number of bits in which two codewords differ.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([np.where(splits >> k & 1, 1, -1) for k in range(languages)]).reshape(languages, len(splits))
    bits = int(np.ceil(10 * np.log2(languages)))
    draw = np.random.default_rng(languages)
    halves = np.where(np.arange(languages) % 2, 1, -1)
    codes = [np.stack([draw.permutation(halves) for _ in range(bits)], axis=1) for _ in range(100)]
    return max(codes, key=lambda c: -(c @ c.T - bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageCodes:
    """Languages with their codewords, and per bit a classifier, an intercept and a reliability."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def chances(self, profiles: np.ndarray) -> np.ndarray:
        """Per text and language a probability, from the weighted loss of the codeword against the answers."""
        answers = profiles @ self.weights + self.intercepts
        losses = np.stack([np.logaddexp(0, -answers * code) @ self.reliability for code in self.codes], axis=1)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likely / likely.sum(axis=1, keepdims=True)


def _fit(profiles: np.ndarray, sides: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of ``sides`` (1 or -1) at once, by accelerated gradient descent."""
    x = np.column_stack([profiles, np.ones(len(profiles), np.float32)])
    w = ahead = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    for step in range(steps):
        pull = sides / (1 + np.exp(np.clip(sides * (x @ ahead), -30, 30)))
        after = ahead + 2 * (x.T @ pull.astype(np.float32) / len(x) - penalty * ahead)
        ahead = after + step / (step + 3) * (after - w)
        w = after
    return w[:-1], w[-1]


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE) -> LanguageCodes:
    """Codewords and classifiers from labelled texts; rows without a label or a letter are left out.

    The sample is drawn by a hash of the key.  Its features, a few kilobytes a text, are sent to the driver.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(language).alias("language"), F.lower(text).alias("text")).filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    names = tuple(sorted(sizes))
    codes = codewords(len(names))
    if len(names) < 2:
        return LanguageCodes(names, codes, np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros(0), np.zeros(0))
    share = F.lit(None)
    for name in names:
        share = F.when(F.col("language") == name, min(1.0, sample / len(names) / sizes[name])).otherwise(share)
    drawn = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 20)) < share * (1 << 20)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _profiled(batches):
            yield pa.RecordBatch.from_arrays([rows.column("language"), pa.array([p.tobytes() for p in found.astype(np.float16)])], ["language", "profile"])

    rows = known.filter(drawn).dropDuplicates(["text"]).select("language", "text").mapInArrow(profile, "language string, profile binary").collect()
    profiles = np.stack([np.frombuffer(r["profile"], np.float16) for r in rows]).astype(np.float32)
    sides = codes[[names.index(r["language"]) for r in rows]].astype(np.float32)
    weights, intercepts = _fit(profiles, sides)
    right = ((profiles @ weights + intercepts) * sides > 0).mean(axis=0)
    return LanguageCodes(names, codes, weights, intercepts, np.clip(2 * right - 1, 0.05, 1))


def classified(documents: DataFrame, model: LanguageCodes, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """The key with ``lang_pred``, ``score`` (0 to 1), ``second`` (the next best language, or null) and ``ambiguous``."""
    rows = documents.select(key, F.lower(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    name = rows.columns[0]
    schema = documents.select(key).schema.add("lang_pred", "string").add("score", "double").add("second", "string").add("ambiguous", "boolean")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, None], object)
        for part, profiles in _profiled(batches):
            chances = model.chances(profiles) if len(names) > 1 else np.zeros((len(profiles), 0))
            # A column without a chance, so that there is a second one for a single language.
            chances = np.column_stack([chances, np.zeros((len(chances), 2))])
            first, second = np.argsort(-chances, axis=1, kind="stable")[:, :2].T
            at = np.arange(len(chances))
            known = part.column("lettered").to_numpy(zero_copy_only=False) & (len(names) > 1)
            score, next_score = np.minimum(chances[at, first], 1) * known, chances[at, second]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.where(known, names[np.minimum(first, len(names) - 1)], UNKNOWN), pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array(np.where(known, names[np.minimum(second, len(names) - 1)], None), pa.string()),
                    pa.array(known & (next_score >= AMBIGUOUS_SHARE * score)),
                ],
                schema.names,
            )

    return rows.mapInArrow(classify, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(documents.filter(~held_out("doc_id")))
    return classified(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "second", "ambiguous")

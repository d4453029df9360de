"""Quality rules as a ledger: every rule once per document, stored as failure bits with its measurements.

Measuring reads the whole text and is the dear part.  The ledger keeps its outcome in a few numbers
per document, so a new policy (a set of rules that reject) or an ablation (what one rule alone rejects)
is a bitwise expression over the ledger, and no text is read again.

A null or empty text has no words; it fails ``few_words``.  Repeated rows are judged each on their own,
and an empty table gives an empty ledger.  Other columns, whatever their names, are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import texts
from parley.plans.common import work_root

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words")

#: Each rule is true where a document fails it.  The position in this table is the rule's bit, so
#: rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_lines >= 3 AND 100 * n_dup_lines > 34 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "echoed_words": "100 * n_echo_words > 30 * n_words",
}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "web-1": tuple(RULES),
}


def measurements(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text: the key and the columns of ``MEASURES``.

    Lines are those with a word; a line equal to an earlier one of its text is a duplicate.  Repeated
    words lie in a run of five that occurs twice or more in the text; an echoed word equals the one before.
    """
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            data, limits = texts.text_bytes(part.column("text"))
            hashes, before = texts.words(data, limits)
            n_texts = part.num_rows
            owner = np.repeat(np.arange(n_texts), np.diff(before))

            def per_text(mask: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(mask))[limits])

            blank = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
            # Lines: each begins with its text or after a line feed.
            begins = np.zeros(len(data) + 1, bool)
            begins[limits[:-1]] = True
            begins[1:] |= data == 10
            starts = np.flatnonzero(begins[:-1])
            lines = texts.segment_hashes(data, starts, skip=data == 10)
            word_bytes = np.append(0, np.cumsum(~blank))
            full = np.diff(word_bytes[np.append(starts, len(data))]) > 0
            line_owner = (np.searchsorted(limits, starts, side="right") - 1)[full]
            n_lines = np.bincount(line_owner, minlength=n_texts)
            keyed = lines[full] ^ texts.mix(line_owner.astype(np.uint64))
            _, firsts = np.unique(keyed, return_index=True)
            n_dup_lines = n_lines - np.bincount(line_owner[firsts], minlength=n_texts)

            runs = texts.rolling(hashes, WINDOW_WORDS)
            whole = np.flatnonzero(owner[: len(runs)] == owner[WINDOW_WORDS - 1 :]) if len(runs) else np.zeros(0, np.int64)
            keyed = runs[whole] ^ texts.mix(owner[whole].astype(np.uint64))
            order = np.argsort(keyed, kind="stable")
            same = keyed[order][1:] == keyed[order][:-1]
            repeated = np.zeros(len(keyed), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            inside = texts.covered(whole[repeated], WINDOW_WORDS, len(hashes))
            echo = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
            columns = [
                np.diff(before),
                per_text(~blank & ((data & 0xC0) != 0x80)),
                per_text(symbol[data]),
                n_lines,
                n_dup_lines,
                np.bincount(owner[inside], minlength=n_texts),
                np.bincount(owner[1:][echo], minlength=n_texts),
            ]
            yield pa.RecordBatch.from_arrays([part.column("key")] + [pa.array(c, pa.int64()) for c in columns], ["key", *MEASURES])

    kind = documents.select(key).schema[0].dataType.simpleString()
    return (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(measure, f"key {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
        .withColumnRenamed("key", key)
    )


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements with ``failures``: bit k is set where the document fails rule k."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measurements(documents, key, text).withColumn("failures", failures)


def policy_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    The ledger is first counted by its distinct failure bits, of which there are few.
    """
    mask = policy_mask(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(policy_mask((name,))).cast("long").alias("bit"), F.lit(name).alias("rule")) for name in POLICIES[policy]])
    counted = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failures")).agg(F.count(F.lit(1)).alias("documents"))
    return (
        counted.select("failures", "documents", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("bit"), F.col("documents")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str, policy: str = "web-1") -> DataFrame:
    """Every document's measurements and verdict, from a ledger stored in the shared work area."""
    folder = work_root(spark, "quality")
    ledger(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(f"{folder}/ledger")
    rows = spark.read.parquet(f"{folder}/ledger")
    failed = ~passes("base-1")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(policy)).alias("kept"), "failures", F.lit(policy).alias("policy"),
    )

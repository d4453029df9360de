"""Find personal data in documents: strict patterns, and a skip-chain random field for what they miss.

Patterns for e-mail addresses, IP addresses, card numbers and phone numbers give the base spans, which always
stay.  A card number with a typing error, or a phone number without its country code, fails them.  Such mentions
often repeat a mention that passes.  So all look-alike mentions of a text form a random field:

- a mention's shape (digits, dots, plus, at sign) speaks for the kinds it could be;
- a link between neighbouring mentions carries how kinds follow each other;
- a skip link between distant mentions with the same ending or beginning carries how alike mentions agree.

Base spans are evidence with a fixed label.  Messages pass along the links until the labels of the others settle,
and a mention that leans to a label becomes a span of that kind.  The potentials are counted over the base spans of
all documents, each factor on its own.  Mentions that fail the patterns have no known label and are not counted.
So shape and neighbours only tell the kinds apart, and what speaks for personal data at all is a mention that passes.
Counts enter as shares: a document has the same spans alone and among any number of its like.

Places are code points, ends exclusive.  A null text is empty and has no spans.  Repeated rows give equal rows.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
NEIGHBOUR_CHARS = 80
ALIKE_DIGITS = 7
#: The weight of counted shares; the rest goes to those assumed before any text.
COUNTED = 0.1
#: How often, before any text, a pair of alike mentions has one label, and how often two given ones.
PRIOR = (20.0, 0.5)
#: Messages have settled when none moves by more than this.
SETTLED = 1e-6
#: What a label must have over none, well above what is left to settle.
LEAN = 1e-4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits are taken whole, from the first one on, so that a long number is read once and not again from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9][\x20().0-9-]{5,}[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and domain; looks only around at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[Span]:
    """All spans (kind, start, end) by the patterns alone, by kind and place."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((3, m.start(), m.end()))
    return found


class Mentions:
    """The look-alike mentions of a text with their shapes, base labels (-1 if open) and links."""

    def __init__(self, text: str, base: list[Span]):
        held = sorted((start, end, kind) for kind, start, end in base)
        covered = [-1]
        for _, end, _ in held:
            covered.append(max(covered[-1], end))
        starts = np.array([h[0] for h in held])
        loose = []
        for m in _NUMBER.finditer(text):
            k = int(np.searchsorted(starts, m.end()))
            if covered[k] <= m.start():
                loose.append((m.start(), m.end(), -1))
        nodes = sorted(held + loose)
        self.spans = [(start, end) for start, end, _ in nodes]
        self.labels = [kind for _, _, kind in nodes]
        words = [text[start:end] for start, end in self.spans]
        digits = [_digits(w) for w in words]
        self.shapes = [f"{'@' in w:d}{w[0] == '+':d}{min(w.count('.'), 4)}:{min(len(d), 20)}" for w, d in zip(words, digits)]
        self.near = [(k, k + 1) for k in range(len(nodes) - 1) if nodes[k + 1][0] - nodes[k][1] <= NEIGHBOUR_CHARS]
        alike: dict[str, list[int]] = defaultdict(list)
        for k, (word, number) in enumerate(zip(words, digits)):
            names = [word.lower()] if "@" in word else ["<" + number[:ALIKE_DIGITS], ">" + number[-ALIKE_DIGITS:]] if len(number) >= ALIKE_DIGITS else []
            for name in names:
                alike[name].append(k)
        # Alike mentions are linked as a tree, and open ones to the nearest base span too.  A number repeated a
        # thousand times has at most two thousand links, and from any mention to any other it takes few of them.
        skips = set()
        for group in alike.values():
            skips.update((group[(k - 1) // 2], group[k]) for k in range(1, len(group)))
            known = [k for k in group if self.labels[k] >= 0]
            for k in group if known else []:
                if self.labels[k] < 0:
                    at = bisect(known, k)
                    nearest = min(known[max(0, at - 1) : at + 1], key=lambda other: abs(other - k))
                    skips.add((min(k, nearest), max(k, nearest)))
        self.skips = sorted(skips)


def count_factors(documents: DataFrame, text: str = "text") -> DataFrame:
    """``factor, one, other, n``: how often shapes and labels, and the labels of linked mentions, go together in base spans."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for body in batch.column("text").to_pylist():
                if not body:
                    continue
                mentions = Mentions(body, base_spans(body))
                labels = ["" if label < 0 else str(label) for label in mentions.labels]
                seen.update(("shape", s, label) for s, label in zip(mentions.shapes, labels) if label)
                seen.update(("near", labels[a], labels[b]) for a, b in mentions.near if labels[a] and labels[b])
                seen.update(("skip", *sorted((labels[a], labels[b]))) for a, b in mentions.skips if labels[a] and labels[b])
        if seen:
            factor, one, other = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(factor), pa.array(one), pa.array(other), pa.array(list(seen.values()), pa.int64())], ["factor", "one", "other", "n"])

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "factor string, one string, other string, n long")
    return counted.groupBy("factor", "one", "other").agg(F.sum("n").alias("n"))


class Field:
    """Potentials of the random field, as logarithms."""

    def __init__(self, rows: list[tuple[str, str, str, int]]):
        shapes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(NONE))
        near, skip = np.zeros((NONE, NONE)), np.zeros((NONE + 1, NONE + 1))
        for factor, one, other, n in rows:
            if factor == "shape":
                shapes[one][int(other)] += n
            elif factor == "near":
                near[int(one), int(other)] += n
            else:
                skip[int(one), int(other)] += n / 2
                skip[int(other), int(one)] += n / 2
        # None is as likely as the likeliest kind, so neither a shape nor a neighbour makes a mention personal data.
        self.shapes = {shape: np.pad(np.log(self._shares(c, np.ones(NONE))), (0, 1), "maximum") for shape, c in shapes.items()}
        near = self._shares(near, np.ones((NONE, NONE)))
        self.near = np.pad(np.log(near / np.outer(near.sum(1), near.sum(0))), (0, 1), "maximum")
        # Two labels against one: which label the pair has makes no difference.
        skip = np.log(self._shares(skip, np.full((NONE + 1, NONE + 1), PRIOR[1]) + np.eye(NONE + 1) * (PRIOR[0] - PRIOR[1])))
        self.skip = skip - np.add.outer(skip.diagonal(), skip.diagonal()) / 2

    @staticmethod
    def _shares(counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Shares by count, mixed with those assumed before."""
        before = before / before.sum()
        return COUNTED * counts / counts.sum() + (1 - COUNTED) * before if counts.any() else before

    def added(self, mentions: Mentions) -> list[Span]:
        """Spans for open mentions that lean to a label, after messages have passed both ways along all links."""
        labels = mentions.labels
        # Without a link to a base span nothing speaks for any label.
        if not any((labels[a] < 0) != (labels[b] < 0) for a, b in mentions.skips):
            return []
        own = np.array([self.shapes.get(shape, np.zeros(NONE + 1)) for shape in mentions.shapes])
        links = []
        for a, b, table in [(a, b, self.near) for a, b in mentions.near] + [(a, b, self.skip) for a, b in mentions.skips]:
            if labels[a] < 0 and labels[b] < 0:
                links += [(a, b, table), (b, a, table.T)]
            elif labels[a] < 0:
                own[a] += table[:, labels[b]]
            elif labels[b] < 0:
                own[b] += table[labels[a]]
        belief = own + self._messages(own, links) if links else own
        best = belief[:, :NONE].argmax(1)
        leans = belief.max(1) > belief[:, NONE] + LEAN
        return [(int(best[k]), *mentions.spans[k]) for k in range(len(labels)) if labels[k] < 0 and leans[k]]

    @staticmethod
    def _messages(own: np.ndarray, links: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
        """What each mention hears in the end.  Links come in pairs, one for each way."""
        source, target = (np.array(x) for x in list(zip(*links))[:2])
        table = np.array([t for _, _, t in links])
        back = np.arange(len(source)) ^ 1
        messages = np.zeros((len(source), NONE + 1))
        # Steps grow shorter, so that messages in a circle settle too.
        step, moved = 0.5, np.inf
        while moved > SETTLED:
            heard = np.zeros_like(own)
            np.add.at(heard, target, messages)
            out = ((own + heard)[source] - messages[back])[:, :, None] + table
            top = out.max(1)
            out = top + np.log(np.exp(out - top[:, None, :]).sum(1))
            change = step * (out - out.max(1, keepdims=True) - messages)
            messages += change
            moved, step = np.abs(change).max(), step * 0.999
        heard = np.zeros_like(own)
        np.add.at(heard, target, messages)
        return heard


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the number of base spans of each kind, ``base`` spans and all ``spans`` as kind:start:end."""
    # Shapes, labels and their pairs are few whatever the size of the corpus.
    field = Field([tuple(row) for row in count_factors(documents, text).collect()])
    kind = documents.select(key).schema[0].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column("text").to_pylist():
                base = base_spans(body or "")
                more = field.added(Mentions(body, base)) if body else []
                count = Counter(span[0] for span in base)
                rows.append((*(count[k] for k in range(NONE)), written(base), written(base + more)))
            columns = list(zip(*rows)) if rows else [()] * (NONE + 2)
            arrays = [pa.array(c, pa.int64() if k < NONE else pa.string()) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *arrays], ["key", *(f"n_{k}" for k in KINDS), "base", "spans"])

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string"
    return source.mapInArrow(find, schema).withColumnRenamed("key", key)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts, a digest of the base spans and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")

import hashlib
import random
import re
import time

import pytest

from parley.llm import personal_data as pii
from tests.llm.rows import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m.group()))


# All addresses and numbers below are made up for the tests.
ODD = [
    None, "", "@", "a@b", "a@b.c", "a@b.c.@d.e", "a@b.cd@e.f", "x@@y.z", "é.a@b-c.de-.f", "a@.b", "999.1.1.1 1.2.3.4.5 01.002.0003.255",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+1", "+12345678(", "1" * 6000, "1." * 3000, "漢字 jo@mail.example.com 漢",
]


def test_base_spans_equal_the_plain_patterns(spark, data_root):
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choice("a.@-+ 1234() ") for _ in range(60)) for _ in range(4000)]
    for text in texts:
        assert pii.written(pii.base_spans(text or "")) == expected(text), text
    frame = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    want = {r.doc_id: hashlib.sha256(expected(r.text).encode()).hexdigest() for r in frame.collect()}
    rows = pii.document_personal_data(spark, f"{data_root}/odd").collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == want and sum(r.n_email for r in rows) > 5


@pytest.mark.parametrize("place", ["before", "after"])
def test_a_mistyped_repeat_takes_the_label_of_its_twin(spark, place):
    good, typo = "4111 1111 1111 1111", "4111 1111 1111 1119"
    filler = " plain words" * 40
    twins = [good, typo] if place == "after" else [typo, good]
    texts = [f"card {twins[0]}{filler} again {twins[1]} end", f"order {typo} only{filler}", "call +1 (555) 010-9999" + filler + " or (555) 010-9999", None, ""] + ["code 5312 7761 9024 1187"] * 20
    rows = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    start = texts[0].index(typo)
    assert f"card:{start}:{start + len(typo)}" in rows[0].spans.split(",") and rows[0].n_card == 1
    assert rows[1].spans == "" and rows[5].spans == "" and rows[3].spans == "" and rows[4].spans == ""
    assert rows[2].spans.count("phone") == 2 and rows[2].n_phone == 1
    for r in rows.values():
        assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))


@pytest.mark.parametrize("others", [0, 1, 3000])
def test_a_document_has_the_same_spans_alone_and_among_its_like(spark, others):
    # Made-up numbers: a phone and a card repeated in a form that fails the patterns, and a code that is neither.
    filler = " plain words" * 40

    def text(k):
        return (
            f"call +1 (555) 010-{k:04}{filler} or (555) 010-{k:04}{filler} card 4111 1111 1111 1111{filler} or 4111 1111 1111 1119"
            f"{filler} code 5312 7761 9024 1187{filler} code 5312 7761 9024 1187"
        )

    rows = pii.find_personal_data(documents(spark, [text(k) for k in range(others + 1)])).collect()
    assert len({r.spans for r in rows}) == 1
    spans = rows[0].spans.split(",")
    assert [s.split(":")[0] for s in spans] == ["card", "card", "phone", "phone"] and len(rows[0].base.split(",")) == 2


def test_labels_reach_mentions_many_links_away(spark):
    # Made-up numbers: the last form is like the second only, and the second like the verified first.
    filler = " plain words" * 10
    text = f"call +1 (555) 010-9999{filler} 555 010 9999" + f"{filler} 5550109 1234" * 150
    row = pii.find_personal_data(documents(spark, [text])).first()
    assert row.n_phone == 1 and row.spans.count("phone") == 152


def test_long_numbers_are_read_in_linear_time():
    # Made-up texts of a million characters; reading a number anew from each digit would take hours.
    for text in ("1" * 1_000_000, "1." * 500_000, ("1" * 100_000 + ".") * 10, "+1 " * 300_000, "a@" * 500_000):
        started = time.perf_counter()
        pii.base_spans(text)
        assert time.perf_counter() - started < 20


def test_no_documents(spark):
    assert pii.find_personal_data(documents(spark, [])).count() == 0

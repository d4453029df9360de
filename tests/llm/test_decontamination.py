import random
import time

import numpy as np

from parley.llm import decontamination as leaks
from tests.llm.rows import documents

DRAW = random.Random(5)


def prose(n):
    return " ".join("".join(DRAW.choice("abcdefghijklmnop") for _ in range(DRAW.randint(2, 8))) for _ in range(n))


def edited(text, edits):
    letters = list(text)
    for place in DRAW.sample(range(len(letters)), edits):
        letters[place] = DRAW.choice(["", "Z", letters[place] + "q"])
    return "".join(letters)


def distance(passage, text):
    """The fewest edits from the passage to any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(passage):
        new = [k + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_every_passage_within_the_budget_is_found_and_no_other(spark):
    items = [prose(n) for n in (12, 25, 40, 60)] + [None, "tiny"]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    texts, want = [None, "", "short", prose(300)], set()
    for item, passage in enumerate(items[:4]):
        for share in (0, 0.02, 0.05, 0.07, 0.1, 0.2):
            near = edited(passage, int(share * len(passage)))
            text = f"{prose(DRAW.randint(0, 60))} {near} {prose(DRAW.randint(0, 60))}"
            if distance(leaks.plain_bytes(passage).tobytes(), leaks.plain_bytes(text).tobytes()) <= leaks.edit_budget(len(passage)):
                want.add((len(texts), item))
            texts.append(text)
    texts.append(items[2].upper().replace(" ", "\n") + prose(200_000))
    want.add((len(texts) - 1, 2))
    found = leaks.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 14
    for r in found:
        part = texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode()
        assert distance(leaks.plain_bytes(items[r.item_id]).tobytes(), leaks.plain_bytes(part).tobytes()) == r.edits


def test_half_of_a_long_text_is_found_and_said_where(spark):
    long = " ".join(prose(20) + " é漢" for _ in range(12))
    half = long[len(long) // 2 :]
    texts = [f"{prose(30)} {half} {prose(30)}", f"{prose(9)} {edited(half, 20)}", f"{prose(9)} {long} {prose(9)}", long[300:400] + prose(90)]
    benchmark = spark.createDataFrame([(4, long)], "item_id long, text string")
    found = leaks.find_passages(documents(spark, texts), benchmark).collect()
    assert {r.doc_id for r in found} == {0, 1, 2} and leaks.without_leaks(documents(spark, texts), benchmark).count() == 1
    for r in found:
        if r.doc_id != 1:
            assert texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode() == long.encode()[r.item_start : r.item_end].decode() and r.edits == 0
    assert [(r.item_start, r.item_end) for r in found if r.doc_id == 2] == [(0, len(long.encode()))]
    assert sum(r.end_byte - r.start_byte for r in found if r.doc_id == 0) > len(half.encode()) - 1.5 * leaks.PART_BYTES


def test_each_block_is_searched_before_the_next_but_one_is_fetched(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 300)
    items = [prose(30) for _ in range(8)]
    events, fetch, search = [], leaks._blocks, leaks._searcher

    def blocks(benchmark):
        for block in fetch(benchmark):
            assert len(block) == 1 or sum(len(text) for _, text in block) <= 300
            events.append("fetched")
            yield block

    def searcher(block, rate):
        events.append("searched")
        return search(block, rate)

    monkeypatch.setattr(leaks, "_blocks", blocks)
    monkeypatch.setattr(leaks, "_searcher", searcher)
    found = leaks.find_passages(documents(spark, items), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    # Every block has its rows stored by now; the plan that reads them holds no search.
    assert "MapInArrow" not in found._jdf.queryExecution().toString() and events.count("fetched") > 3
    assert events[:4] == ["fetched", "fetched", "searched", "searched"] and events[4:] == ["fetched", "searched"] * (len(events) // 2 - 2)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(8)]


def test_the_case_of_accented_and_other_alphabets_does_not_matter(spark):
    items = ["éàî çûé " + prose(9) + " œuvré ñandú", "добрый день всем " + "жизнь прекрасна сегодня " * 2]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.find_passages(documents(spark, [f"{prose(5)} {t.upper()} {prose(5)}" for t in items]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 0, 0), (1, 1, 0)}
    odd = "İẞȺ漢字😀É"
    assert leaks.plain_bytes(odd).tobytes().decode() == "İẞȺ漢字😀é"


def test_alignment_equals_a_cell_by_cell_one():
    for _ in range(20):
        passage, text = prose(4), prose(9)
        text = text[:10] + edited(passage, 3) + text[10:]
        a, b = (np.frombuffer(x.encode(), np.uint8) for x in (passage, text))
        assert leaks.best_alignment(a, b)[0] == distance(passage, text)


def test_alignment_within_a_budget_and_its_limits():
    for k in range(200):
        passage = "".join(DRAW.choice("ab" if k % 2 else "abcdefgh") for _ in range(DRAW.randint(1, 40)))
        text = "".join(DRAW.choice("ab") for _ in range(DRAW.randint(0, 12))) + edited(passage, min(len(passage), k % 5)) * DRAW.randint(0, 2)
        a, b = (np.frombuffer(x.encode(), np.uint8) for x in (passage, text))
        fewest, budget = distance(passage, text), DRAW.randint(0, 8)
        hit = leaks.align(a, b, budget)
        assert (hit is None) == (fewest > budget)
        if hit:
            edits, start, end = hit
            assert edits == fewest == distance(passage, text[start:end]) and (end == 0 or distance(passage, text[: end - 1]) > fewest)


def test_a_changed_copy_of_a_very_long_text_is_aligned_within_seconds():
    passage = prose(34_000)[:200_000]
    near = edited(passage, 2_000)
    a, b = (np.frombuffer(x.encode(), np.uint8) for x in (passage, prose(500) + near + prose(500)))
    begun = time.monotonic()
    edits, start, end = leaks.align(a, b, leaks.edit_budget(len(a)))
    assert 1_500 < edits <= 2_000 and abs(end - start - len(near)) < 10 and time.monotonic() - begun < 30


def test_most_of_a_text_a_little_longer_than_a_part_is_found(spark):
    item = prose(90)[:390]
    benchmark = spark.createDataFrame([(1, item), (2, "tiny"), (3, None)], "item_id long, text string")
    found = leaks.find_passages(documents(spark, [prose(20) + item[40:345] + prose(20), prose(100)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1)}
    assert {r.item_id for r in leaks.not_searched(benchmark).collect()} == {2, 3}


def test_filter_and_empty_tables(spark):
    passage = prose(30)
    frame = documents(spark, [f"{prose(20)} {passage}", prose(50), None])
    benchmark = spark.createDataFrame([(7, passage), (7, passage)], "item_id long, text string")
    kept = leaks.without_leaks(frame, benchmark)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert leaks.without_leaks(frame, benchmark.limit(0)).count() == 3
    assert leaks.without_leaks(frame.limit(0), benchmark).count() == 0

import os
from collections import Counter

import pytest

from parley import schemas
from parley.operators import conversations as conv
from parley.operators.enrich import enrich_messages
from parley.operators.quality import CheckFailed
from parley.plans import batch
from parley.sources import lake
from parley.sources.tables import read_feed_lines, read_messages
from tests.edge_rows import edge_messages, edge_orders


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _summary_row(order_id, city):
    return (order_id, city, 1, 2, 1, 1, "courier", 1, 1, 2, "DELIVERED")


def test_publish_round_trip_keeps_text_codes_and_nulls(spark, scratch):
    # Made-up rows: a numeric-looking code, an empty code, a NULL code and a repeat.
    data = [_summary_row(1, "007"), _summary_row(2, ""), _summary_row(3, None), _summary_row(4, "BCN"), _summary_row(4, "BCN")]
    summary = spark.createDataFrame(data, schemas.SUMMARY)
    published = lake.publish_summary(summary, scratch, "2024-02-01")
    assert published.schema == schemas.SUMMARY
    got = rows(published)
    assert got[_summary_row(1, "007")] == 1
    assert got[_summary_row(2, None)] == 1 and got[_summary_row(3, None)] == 1
    assert got[_summary_row(4, "BCN")] == 2
    csv = spark.read.option("header", True).csv(lake.run_path(scratch, "2024-02-01", lake.SUMMARY_CSV))
    assert csv.count() == 5
    # A second run for the same date replaces the first; another date is untouched.
    lake.publish_summary(summary.limit(1), scratch, "2024-03-01")
    again = lake.publish_summary(summary, scratch, "2024-02-01")
    assert rows(again) == got
    assert lake.read_summary(spark, lake.run_path(scratch, "2024-03-01", lake.SUMMARY)).count() == 1


def test_empty_summary_reads_as_zero_rows(spark, scratch):
    empty = spark.createDataFrame([], schemas.SUMMARY)
    published = lake.publish_summary(empty, scratch, "2024-02-01")
    assert published.count() == 0 and published.columns == list(schemas.SUMMARY_COLUMNS)


def test_incomplete_dataset_is_refused(spark, scratch):
    os.makedirs(os.path.join(scratch, "2024-02-01", lake.SUMMARY))
    with pytest.raises(FileNotFoundError):
        lake.read_summary(spark, lake.run_path(scratch, "2024-02-01", lake.SUMMARY))


def test_read_month_prunes_partitions(spark, sf_small, scratch):
    path = lake.run_path(scratch, "2024-07-01", lake.ENRICHED)
    enriched = enrich_messages(read_messages(spark, sf_small))
    lake.write_parquet(enriched, path, ("year", "month"))
    june = lake.read_enriched(spark, path, 2024, 6)
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    expected = enriched.where("year = 2024 AND month = 6")
    assert rows(june) == rows(expected)
    whole_year = lake.read_enriched(spark, path, 2024)
    assert whole_year.count() == enriched.where("year = 2024").count()


def test_inventory_lists_data_files_only(spark, scratch):
    summary = conv.conversation_summary(edge_messages(spark), edge_orders(spark))
    for day in ("2024-02-01", "2024-03-01"):
        lake.publish_summary(summary, scratch, day)
        lake.write_json_lines(edge_orders(spark), lake.run_path(scratch, day, lake.RAW))
    inv = lake.inventory(spark, scratch)
    got = inv.collect()
    assert {r.type for r in got} == {"json", "parquet"}
    assert {r.run_date for r in got} == {"2024-02-01", "2024-03-01"}
    assert not any(r.name.startswith("_") or r.name.endswith(".csv") for r in got)
    parts = {r.partition for r in got if r.dataset == lake.SUMMARY}
    assert "city_code=BCN" in parts
    on_disk = sum(
        1
        for root, _, files in os.walk(scratch)
        for f in files
        if f.endswith((".json", ".parquet")) and not f.startswith((".", "_")) and "_temporary" not in root
    )
    assert len(got) == on_disk
    assert lake.inventory(spark, os.path.join(scratch, "missing")).count() == 0


def test_update_inventory_replaces_one_run_date(spark, scratch):
    summary = conv.conversation_summary(edge_messages(spark), edge_orders(spark))
    lake.publish_summary(summary, scratch, "2024-02-01")
    lake.publish_summary(summary, scratch, "2024-03-01")
    first = rows(lake.update_inventory(spark, scratch, "2024-02-01"))
    assert {r[0] for r in first} == {"2024-02-01"}
    lake.update_inventory(spark, scratch, "2024-03-01")
    # Rewrite March; refreshing February must leave the stored March rows as they were.
    stored_march = rows(lake.update_inventory(spark, scratch, "2024-03-01").where("run_date = '2024-03-01'"))
    lake.publish_summary(summary.limit(2), scratch, "2024-03-01")
    after = rows(lake.update_inventory(spark, scratch, "2024-02-01"))
    assert Counter({r: n for r, n in after.items() if r[0] == "2024-03-01"}) == stored_march
    assert Counter({r: n for r, n in after.items() if r[0] == "2024-02-01"}) == first
    assert rows(lake.update_inventory(spark, scratch, "2024-02-01")) == after


def _feed_drop(spark, data_root):
    lines = read_feed_lines(spark, os.path.join(data_root, "sf0.01"))
    return lines, "2024-06"


def test_monthly_run_publishes_and_gate_fails_on_dirty_drop(spark, data_root, scratch):
    lines, drop = _feed_drop(spark, data_root)
    with pytest.raises(CheckFailed, match="expected"):
        batch.run_batch(spark, lines, scratch, "2024-06-01", drop)
    # The summary was published before the gate ran, and stays.
    published = lake.read_summary(spark, lake.run_path(scratch, "2024-06-01", lake.SUMMARY))
    assert published.count() > 0
    gate = spark.read.parquet(lake.run_path(scratch, "2024-06-01", lake.GATE)).first()
    assert not gate.passed and gate.expected == gate.actual + 1


def test_resumed_run_equals_uninterrupted_run(spark, data_root, scratch):
    lines, drop = _feed_drop(spark, data_root)
    whole = os.path.join(scratch, "whole")
    parted = os.path.join(scratch, "parted")
    expected = rows(batch.run_batch(spark, lines, whole, "2024-06-01", drop, enforce_gate=False))
    for step in ("land", "parse", "enrich"):
        batch.run_batch(spark, lines, parted, "2024-06-01", drop, stop_after=step, enforce_gate=False)
    # A write that died half-way: its folder exists without _SUCCESS.
    summary_dir = os.path.join(parted, "2024-06-01", lake.SUMMARY, "city_code=XXX")
    os.makedirs(summary_dir)
    open(os.path.join(summary_dir, "part-00000-partial.parquet"), "wb").close()
    resumed = rows(batch.run_batch(spark, lines, parted, "2024-06-01", drop, enforce_gate=False))
    assert resumed == expected

    def files(root):
        inv = lake.inventory(spark, root).select("dataset", "partition", "type")
        return Counter(tuple(r) for r in inv.collect())

    assert files(whole) == files(parted)
    # Repeating a finished run changes nothing.
    assert rows(batch.run_batch(spark, lines, parted, "2024-06-01", drop, enforce_gate=False)) == expected
    landed = batch.landing_report(batch.landed_lines(spark, parted, "2024-06-01"))
    assert sum(r.lines for r in landed.collect()) == lines.where(f"fileName LIKE 'drop={drop}/%'").count()


def test_empty_drop_runs_end_to_end(spark, data_root, scratch):
    lines, _ = _feed_drop(spark, data_root)
    published = batch.run_batch(spark, lines, scratch, "2030-01-01", "2030-01")
    assert published.count() == 0 and published.schema == schemas.SUMMARY
    gate = spark.read.parquet(lake.run_path(scratch, "2030-01-01", lake.GATE)).first()
    assert gate.passed and gate.expected == 0
    assert lake.read_enriched(spark, lake.run_path(scratch, "2030-01-01", lake.ENRICHED)).count() == 0


def test_a_run_stores_its_checks_and_fails_on_required_ones(spark, data_root, scratch):
    lines, drop = _feed_drop(spark, data_root)
    batch.run_batch(spark, lines, scratch, "2024-06-01", drop, enforce_gate=False)
    stored = spark.read.parquet(lake.run_path(scratch, "2024-06-01", lake.CHECKS)).collect()
    passed = {r["check"]: r["passed"] for r in stored}
    assert all(passed[c] for c in ("messages_not_empty", "orders_not_empty", "summary_not_empty", "enrich_row_count", "opener_present"))
    assert not passed["messages_in_month"]  # some messages land late
    # Enriched rows that got lost, and a summary row that names no opener.
    enriched, summary = (lake.run_path(scratch, "2024-06-01", d) for d in (lake.ENRICHED, lake.SUMMARY))
    few = spark.createDataFrame(lake.read_enriched(spark, enriched).limit(5).collect(), lake.read_enriched(spark, enriched).schema)
    lake.write_parquet(few, enriched, ("year", "month"))
    row = lake.read_summary(spark, summary).limit(1).collect()[0].asDict() | {"first_message_by": None, "num_messages_courier": 0, "num_messages_customer": 0}
    lake.write_parquet(spark.createDataFrame([row], schemas.SUMMARY), summary, ("city_code",))
    failed = {r["check"] for r in batch.run_checks(spark, scratch, "2024-06-01", drop).where("NOT passed").collect()}
    assert failed >= {"enrich_row_count", "opener_present", "has_messages"}
    with pytest.raises(CheckFailed, match="summary"):
        batch.run_batch(spark, lines, scratch, "2030-01-01", "2030-01", required_checks=("summary_not_empty",))


def test_lost_rows_stop_a_run_before_it_publishes(spark, data_root, scratch, monkeypatch):
    lines, drop = _feed_drop(spark, data_root)
    monkeypatch.setattr(batch, "enrich_messages", lambda messages: enrich_messages(messages).limit(5))
    with pytest.raises(CheckFailed, match="enrich_row_count"):
        batch.run_batch(spark, lines, scratch, "2024-06-01", drop)
    assert not lake.exists(spark, lake.run_path(scratch, "2024-06-01", lake.SUMMARY))
    stored = spark.read.parquet(lake.run_path(scratch, "2024-06-01", lake.CHECKS))
    assert {r["check"] for r in stored.collect()} == {"messages_not_empty", "orders_not_empty", "enrich_row_count", "messages_in_month"}


def test_raw_lines_land_in_a_plain_folder_per_feed(spark, scratch):
    import datetime as dt

    # Made-up lines with characters that JSON escapes, one of them in a feed that the next landing lacks.
    def lines(*rows):
        return spark.createDataFrame([(k, "drop=2024-02/a.json", feed, dt.datetime(2024, 2, 1), line) for k, (feed, line) in enumerate(rows)], schemas.FEED_LINES)

    first = [("orders", '{"a": "\\u00e9"},'), ("orders", ' \t"\\'), ("messages", ""), ("odd/feed", "x")]
    report = batch.land_raw(lines(*first), scratch, "2024-02-01", "2024-02")
    assert {tuple(r) for r in report.collect()} == {("orders", 1, 2), ("messages", 1, 1), ("odd/feed", 1, 1)}
    assert {"orders", "messages"} < set(os.listdir(lake.run_path(scratch, "2024-02-01", lake.RAW)))
    assert sorted((r.feed, r.line) for r in batch.landed_lines(spark, scratch, "2024-02-01").collect()) == sorted(first)
    assert {tuple(r) for r in batch.land_raw(lines(*first[:3]), scratch, "2024-02-01", "2024-02").collect()} == {("orders", 1, 2), ("messages", 1, 1)}
    assert batch.landed_lines(spark, scratch, "2024-02-01").count() == 3
    assert batch.land_raw(lines(), scratch, "2024-02-01", "2024-02").count() == 0


def test_a_run_reads_only_the_files_of_its_drop(spark, data_root, scratch):
    lines = read_feed_lines(spark, os.path.join(data_root, "sf0.001"))
    drops = batch.split_by_drop(lines, f"{scratch}/drops")
    assert sum(d.count() for d in drops.values()) == lines.where("fileName LIKE 'drop=%'").count() and len(drops) > 1
    for month, drop in drops.items():
        assert {f"drop_month={month}" in name for name in drop.inputFiles()} == {True}
        assert drop.schema == lines.schema


def test_intermediate_tables_are_kept_on_request(spark, data_root, scratch):
    lines, drop = _feed_drop(spark, data_root)
    batch.run_batch(spark, lines, scratch, "2024-06-01", drop, keep_intermediates=True, enforce_gate=False)
    enriched = lake.read_enriched(spark, lake.run_path(scratch, "2024-06-01", lake.ENRICHED))
    for dataset, build in (
        (lake.OPENERS, conv.first_message_senders),
        (lake.DELAYS, conv.first_response_delays),
        (lake.LAST_STAGES, conv.last_message_order_stage),
        (lake.AGGREGATIONS, conv.conversation_aggregations),
    ):
        stored = spark.read.parquet(lake.run_path(scratch, "2024-06-01", dataset))
        assert rows(stored) == rows(build(enriched)), dataset


def test_a_resumed_run_redoes_what_follows_a_redone_step(spark, data_root, scratch):
    lines = read_feed_lines(spark, os.path.join(data_root, "odd"))
    months = [r[0] for r in lines.selectExpr("substr(fileName, 6, 7) AS m").distinct().orderBy("m").collect()]
    run = lambda drop, **how: batch.run_batch(spark, lines, scratch, "2024-06-01", drop, enforce_gate=False, **how)
    rows = lambda frame: sorted(map(repr, frame.collect()))
    first = rows(run(months[3]))
    with pytest.raises(ValueError, match=months[3]):
        run(months[4])
    # Another drop forced onto the date, stopped early: the older summary must not survive the resume.
    run(months[4], resume=False, stop_after="parse")
    second = rows(run(months[4], keep_intermediates=True))
    alone = rows(batch.run_batch(spark, lines, f"{scratch}/alone", "2024-06-01", months[4], enforce_gate=False))
    assert second == alone and second != first
    assert lake.is_complete(spark, lake.run_path(scratch, "2024-06-01", lake.AGGREGATIONS))


def test_inventory_of_an_emptied_run_goes(spark, scratch):
    for date in ("2024-01-01", "2024-02-01"):
        lake.write_parquet(spark.range(3), lake.run_path(scratch, date, "numbers"))
        lake.update_inventory(spark, scratch, date)
    spark.range(0).write.mode("overwrite").csv(lake.run_path(scratch, "2024-01-01", "numbers"))
    assert {r.run_date for r in lake.update_inventory(spark, scratch, "2024-01-01").collect()} == {"2024-02-01"}

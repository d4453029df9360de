"""Streams over the message log: final sink content equals the batch definition,
also when the log arrives file by file and the query is stopped and restarted."""

import os

import duckdb
import pytest

from parley.operators import conversations as conv
from parley.operators import enrich as enr
from parley.sources.tables import read_orders
from parley.streaming import jobs
from tests.oracle import assert_same_rows

FOLDER = "odd"


@pytest.fixture(scope="module")
def arrivals(data_root, tmp_path_factory):
    """The message log split into one file per drop month, named in arrival order."""
    src = os.path.join(data_root, FOLDER, "chat_messages.parquet")
    out = tmp_path_factory.mktemp("arrivals")
    con = duckdb.connect()
    months = [r[0] for r in con.sql(f"SELECT DISTINCT strftime(ingestedAt, '%Y-%m') FROM '{src}' ORDER BY 1").fetchall()]
    for i, m in enumerate(months):
        con.sql(
            f"COPY (SELECT * FROM '{src}' WHERE strftime(ingestedAt, '%Y-%m') = '{m}' ORDER BY ingestedAt) "
            f"TO '{out}/drop-{i:03d}.parquet' (FORMAT parquet)"
        )
    return str(out), len(months)


def _staged(arrivals, tmp_path, upto):
    """A landing folder holding the first ``upto`` files (links into the split log)."""
    src, _ = arrivals
    names = sorted(os.listdir(src))[:upto]
    for n in names:
        target = tmp_path / "landing" / n
        target.parent.mkdir(exist_ok=True)
        if not target.exists():
            os.symlink(os.path.join(src, n), target)
    return str(tmp_path / "landing")


def _run_in_two_parts(spark, arrivals, tmp_path, start, extra_runs=0):
    """Start a query on half of the files, stop it, land the rest, restart from its checkpoint."""
    _, n = arrivals
    for upto in (n // 2, n) + (n,) * extra_runs:
        landing = _staged(arrivals, tmp_path, upto)
        queries = start(jobs.message_stream(spark, landing, max_files_per_trigger=3))
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
            assert q.exception() is None


def test_stream_enrich(spark, data_root, arrivals, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_parts(spark, arrivals, tmp_path, lambda s: jobs.start_enrich(s, sink, ckpt))
    from parley import schemas

    out = spark.read.schema(schemas.ENRICHED_MESSAGES).parquet(sink).select(*schemas.ENRICHED_MESSAGES.fieldNames())
    assert_same_rows(out, enr.ENRICH_MESSAGES_SQL, os.path.join(data_root, FOLDER))


def test_stream_dedup(spark, data_root, arrivals, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_parts(spark, arrivals, tmp_path, lambda s: jobs.start_dedup(s, sink, ckpt))
    assert_same_rows(jobs.dedup_result(spark, sink), enr.DEDUP_MESSAGES_SQL, os.path.join(data_root, FOLDER))


def test_stream_summary(spark, data_root, arrivals, tmp_path):
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    orders = read_orders(spark, os.path.join(data_root, FOLDER))
    _run_in_two_parts(spark, arrivals, tmp_path, lambda s: jobs.start_conversation_summary(s, root, ckpt))
    assert_same_rows(jobs.summary_result(spark, root, orders), conv.CONVERSATION_SUMMARY_SQL, os.path.join(data_root, FOLDER))


def test_stream_monthly_counts(spark, data_root, arrivals, tmp_path):
    on_time, late, ckpt = str(tmp_path / "on"), str(tmp_path / "late"), str(tmp_path / "ckpt")
    _run_in_two_parts(spark, arrivals, tmp_path, lambda s: jobs.start_monthly_counts(s, on_time, late, ckpt))
    out = jobs.monthly_counts_result(spark, on_time, late)
    assert_same_rows(out, jobs.MONTHLY_COUNTS_SQL, os.path.join(data_root, FOLDER))
    # Each month was emitted once: no duplicate (year, month) rows in the on-time sink.
    raw = spark.read.parquet(on_time)
    assert raw.count() == raw.select("year", "month").distinct().count()


def test_stream_alerts(spark, data_root, arrivals, tmp_path):
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _run_in_two_parts(spark, arrivals, tmp_path, lambda s: jobs.start_unanswered_alerts(s, root, ckpt))
    out = jobs.alerts_result(spark, root)
    assert out.count() == out.select("order_id").distinct().count()
    assert_same_rows(out, jobs.UNANSWERED_ALERTS_SQL, os.path.join(data_root, FOLDER))
    # No alert was raised twice in a row, and none withdrawn that did not stand.
    events = {}
    for r in spark.read.parquet(f"{root}/alerts").orderBy("batch").collect():
        events.setdefault(r.order_id, []).append((r.raised, r.first_message_at, r.opener_from_id))
    assert all(a != b and (a[0] or b[0]) for told in events.values() for a, b in zip([(False, None, None), *told], told))


def test_alert_goes_when_a_reply_arrives_months_late(spark, tmp_path):
    # Made-up messages: an opener, and a reply sent at once that is delivered 230 days later.
    from parley import schemas

    first = "1, 7, 'Customer iOS', 1, 1, 2, 2, true, 'DELIVERING', '2024-01-01T00:00:00Z', TIMESTAMP_NTZ'2024-02-01 00:00:00'"
    reply = "2, 7, 'Courier App', 1, 2, 1, 2, false, 'DELIVERING', '2024-01-01T00:05:00Z', TIMESTAMP_NTZ'2024-08-20 00:00:00'"
    names = ", ".join(schemas.MESSAGES.fieldNames())
    root, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    for row, alerts in ((first, 1), (reply, 0)):
        spark.sql(f"SELECT * FROM VALUES ({row}) AS t({names})").to(schemas.MESSAGES).write.mode("append").parquet(landing)
        jobs.start_unanswered_alerts(jobs.message_stream(spark, landing), root, str(tmp_path / "ckpt")).awaitTermination()
        assert jobs.alerts_result(spark, root).count() == alerts
    assert [r.raised for r in spark.read.parquet(f"{root}/alerts").orderBy("batch").collect()] == [True, False]


@pytest.mark.parametrize("name", ["stream_enrich_messages", "stream_conversation_summary", "stream_dedup_messages", "stream_monthly_counts_with_watermark", "stream_unanswered_alerts"])
def test_a_table_in_several_files_streams_like_one_file(spark, sf_tiny, tmp_path, name):
    from parley.plans import streams

    for table, files in (("chat_messages", 3), ("delivery_orders", 1)):
        source = spark.read.parquet(f"{sf_tiny}/{table}.parquet")
        source.repartitionByRange(files, source.columns[0]).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(streams, name)
    one, many = (sorted(map(repr, job(spark, folder).collect())) for folder in (sf_tiny, str(tmp_path)))
    assert one == many and one

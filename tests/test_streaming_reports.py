import datetime
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodestone.operators import weblog
from lodestone.sources import storage
from lodestone.streaming import changelog, jobs, reports

from tests.support import rows_of

STATUS = (["response_code"], "response_code int, count bigint")


def _feed(spark, rows, source, n, number, schema):
    """Let part ``number`` of ``n`` arrive and return the stream over all parts."""
    rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(n)) == number).write.parquet(f"{source}/part{number}")
    return jobs.read_stream(spark, f"{source}/*", schema, files_per_trigger=1)


def test_compaction_keeps_counts_and_bounds_reading(spark, data_root, tmp_path):
    logs = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    out, checkpoint, source = (str(tmp_path / n) for n in ("out", "checkpoint", "source"))
    for i in range(4):
        lines = _feed(spark, logs, source, 4, i, jobs.ACCESS_LOG_SCHEMA)
        jobs.run(jobs.start_changelog(jobs.status_counts(lines), out, checkpoint))
        so_far = weblog.parse_access_log(spark.read.parquet(f"{source}/*"))
        for _ in range(i):  # none after the first run, then more and more often
            assert changelog.compact(spark, out, *STATUS, readers_seconds=0) == []
        assert rows_of(jobs.read_changelog(spark, out, *STATUS)) == rows_of(weblog.response_code_counts(so_far, None))
        if i:
            assert len(storage.list_names(spark, f"{out}/data")) == 1


def _store(spark, root, batches=3):
    changelog.open_store(spark, root)
    for batch in range(batches):
        changelog.add_batch(spark.createDataFrame([(200, batch + 1), (300 + batch, 1)], STATUS[1]), root, batch)
    return {200: batches, **{300 + b: 1 for b in range(batches)}}


def test_stops_at_any_point_of_a_compaction(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    expected = _store(spark, root)
    read = lambda: dict(map(tuple, changelog.read_totals(spark, root, *STATUS).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("create_marker", "remove_made"):
        with monkeypatch.context() as patch:
            patch.setattr(changelog, step, stop)
            with pytest.raises(KeyboardInterrupt):
                changelog.compact(spark, root, *STATUS, readers_seconds=0)
        assert read() == expected
    changelog.add_batch(spark.createDataFrame([(200, 3), (302, 1)], STATUS[1]), root, 2)  # the last batch runs again
    assert read() == expected
    changelog.add_batch(spark.createDataFrame([(200, 9)], STATUS[1]), root, 3)
    assert read() == expected | {200: 9}


def test_what_other_runs_wrote_is_left_and_named(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    expected = _store(spark, root)
    monkeypatch.setattr(storage, "_made", set())
    left = changelog.compact(spark, root, *STATUS, readers_seconds=0)
    assert len(left) == 4 and len(storage.list_names(spark, f"{root}/data")) == 4
    assert dict(map(tuple, changelog.read_totals(spark, root, *STATUS).collect())) == expected


def test_damage_is_never_read_as_empty(spark, tmp_path):
    root = tmp_path / "store"
    with pytest.raises(FileNotFoundError):
        changelog.read_totals(spark, str(root), *STATUS)
    changelog.open_store(spark, str(root))
    assert changelog.read_totals(spark, str(root), *STATUS).count() == 0
    with pytest.raises(ValueError, match="lacks batches"):
        changelog.add_batch(spark.createDataFrame([(200, 9)], STATUS[1]), str(root), 5)
    _store(spark, str(root))
    next(root.glob("data/*/part-*")).unlink()
    with pytest.raises(ValueError, match="lost"):
        changelog.read_totals(spark, str(root), *STATUS)


def test_access_log_report_over_a_stream(spark, data_root, tmp_path):
    logs = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    huge = '203.0.113.9 - - [01/Mar/2026:00:00:00 +0000] "GET /huge HTTP/1.1" 200 9000000000000000000'
    logs = logs.select("line_id", "source", "line").union(spark.range(3).select(-F.col("id") - 1, F.lit("made up"), F.lit(huge)))
    out, checkpoint, source = (str(tmp_path / n) for n in ("out", "checkpoint", "source"))
    for i in range(3):
        lines = _feed(spark, logs, source, 3, i, jobs.ACCESS_LOG_SCHEMA)
        jobs.run(reports.start_access_log_report(lines, out, checkpoint))
        got = {(r.report, r.item): r.value for r in reports.read_access_log_report(spark, out).collect()}
        want = {(r.report, r.item): r.value for r in weblog.access_log_report(spark.read.parquet(f"{source}/*")).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
    assert any(r == "frequent_client" for r, _ in got) and got["size_sum", None] > 2**64


def test_report_over_no_lines(spark, tmp_path):
    out = str(tmp_path / "out")
    changelog.open_store(spark, out)
    assert {tuple(r) for r in reports.read_access_log_report(spark, out).collect()} == {
        (f"size_{n}", None, None) for n in ("avg", "max", "min", "sum")}


def test_hourly_sales_over_a_stream(spark, data_root, tmp_path):
    events = spark.read.parquet(f"{data_root}/odd/purchase_events.parquet").select("event_id", "body")
    made_up = [(-1, '{"ts":"2026-03-01T00:30:00+01:00","productCategory":"x","orderTotal":2}'), (-2, '{"ts":"soon","orderTotal":1}'),
               (-3, '{"ts":"2026-03-01T23:59:59Z"} {}'), (-4, '{"ts":"2026-02-28T23:00:00","productCategory":"x"}')]
    events = events.union(spark.createDataFrame(made_up, events.schema))
    out, checkpoint, source = (str(tmp_path / n) for n in ("out", "checkpoint", "source"))
    for i in range(3):  # the last part delivers everything again
        events.where((F.pmod("event_id", F.lit(2)) == i) | F.lit(i == 2)).write.parquet(f"{source}/part{i}")
        stream = jobs.read_stream(spark, f"{source}/*", jobs.PURCHASE_EVENT_SCHEMA, files_per_trigger=1)
        jobs.run(reports.start_hourly_sales(stream, out, checkpoint))
    orders, revenue = Counter(), defaultdict(list)
    for body in dict(map(tuple, events.collect())).values():
        event = _object(body)
        try:
            hour = datetime.datetime.fromisoformat(event.get("ts") or "")
            hour = (hour if hour.tzinfo else hour.replace(tzinfo=datetime.UTC)).timestamp() // 3600 * 3600
        except ValueError:
            hour = None
        key = hour, event.get("productCategory")
        orders[key] += 1
        revenue[key] += [] if event.get("orderTotal") is None else [event["orderTotal"]]
    got = reports.read_hourly_sales(spark, out).withColumn("hour", F.col("hour").cast("long")).collect()
    assert {(r.hour, r.productCategory): r.orders for r in got} == orders
    for r in got:
        values = revenue[r.hour, r.productCategory]
        assert r.revenue == (pytest.approx(sum(values)) if values else None)


def _object(body: str) -> dict:
    try:
        return json.loads(body)
    except ValueError:
        return {}

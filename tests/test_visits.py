import datetime
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodestone.operators import weblog
from lodestone.plans import logload
from lodestone.plans import weblog as plans

from tests.support import assert_same, rows_of


def test_queries_match_sql(spark, sf_small):
    assert_same(plans.sessionized_clients(spark, sf_small), weblog.SESSIONS_SQL, sf_small)
    assert_same(plans.broken_links(spark, sf_small), weblog.BROKEN_LINKS_SQL, sf_small)
    assert_same(logload.access_log_load_job(spark, sf_small), weblog.LOADED_PER_DAY_SQL, sf_small)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_request_seconds(spark, zone):
    real = {"01/Mar/2026:00:10:00 +0100": "2026-02-28T23:10:00+00:00", "29/Feb/2024:7:00:59\t-0530": "2024-02-29T12:30:59+00:00",
            "08/Mar/2026:02:30:00 +0000": "2026-03-08T02:30:00+00:00", "31/Dec/2026:23:59:59 -1800": "2027-01-01T17:59:59+00:00"}
    unreal = ["29/Feb/2026:00:00:00 +0000", "01/mar/2026:00:00:00 +0000", "01/Mar/2026:24:00:00 +0000", "01/Mar/2026:00:60:00 +0000",
              "01/Mar/2026:00:00:60 +0000", "01/Mar/2026:00:00:00 +1801", "01/Mar/2026:00:00:00 +0060", "00/Mar/2026:00:00:00 +0000",
              "1/Mar/2026:00:00:00 +0000", "01/Mar/2026:00:00:00 +0000\n", "x", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in [*real, *unreal]], "date_time string")
        got = dict(map(tuple, weblog.with_request_seconds(df).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {t: int(datetime.datetime.fromisoformat(v).timestamp()) for t, v in real.items()} | dict.fromkeys(unreal)


def test_sessions_match_a_walk_through_each_client(spark, data_root):
    parsed = weblog.parse_access_log(spark.read.parquet(f"{data_root}/odd/access_log.parquet"))
    times = defaultdict(list)
    for row in weblog.with_request_seconds(parsed, "s").where("s IS NOT NULL").collect():
        times[row.ip_address].append(row.s)
    for gap in (7, 1800):
        expected = set()
        for client, seconds in times.items():
            visit = []
            for s in sorted(seconds) + [float("inf")]:
                if visit and s - visit[-1] > gap:
                    expected.add((client, visit[0], visit[-1], len(visit)))
                    visit = []
                visit.append(s)
        got = weblog.sessions(parsed, gap).select("ip_address", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "requests")
        assert {tuple(r) for r in got.collect()} == expected


def test_referers(spark):
    """Made-up lines after the size."""
    start = '198.51.100.1 - - [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 404 12'
    tails = {"": None, ' "http://x/?q=%20 b" "agent"': "http://x/?q=%20 b", ' "-" "agent"': None, ' "" "agent"': None,
             ' "http://open': None, '  "http://x" "a"': None, ' "A"': "A", ' - "B"': None}
    logs = spark.createDataFrame([(i, start + t) for i, t in enumerate(tails)], "line_id long, line string")
    assert sorted(map(str, (r.referer for r in weblog.broken_links(logs).collect()))) == sorted({str(v) for v in tails.values()})


def test_loading_again_adds_nothing(spark, data_root, tmp_path):
    logs = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    out = str(tmp_path / "table")
    for part in (logs.where("line_id % 3 > 0"), logs, logs):
        logload.load_log_lines(part, out)
    loaded, rejected = logload.loaded_lines(spark, out), logload.rejected_lines(spark, out)
    assert rows_of(loaded.select("line_id").union(rejected.select("line_id"))) == rows_of(logs.select("line_id"))
    assert rows_of(rejected) == rows_of(logs.join(rejected, "line_id", "left_semi").select("line_id", "source", "line"))
    assert loaded.where("day <> CAST(event_time AS DATE)").isEmpty()
    days = {re.sub("day=", "", p.name) for p in (tmp_path / "table/loaded").iterdir() if p.is_dir()}
    assert days == {str(r.day) for r in loaded.select("day").distinct().collect()}


def test_loading_only_rejected_lines(spark, tmp_path):
    out = str(tmp_path / "table")
    logload.load_log_lines(spark.createDataFrame([(1, "a", "no log line"), (2, "a", None)], "line_id long, source string, line string"), out)
    assert rows_of(logload.lines_per_day(spark, out)) == {("a", None, 2): 1}

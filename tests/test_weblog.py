from pyspark.sql import functions as F

from lodestone.operators import weblog as ops
from lodestone.plans import weblog as q

from tests.support import assert_same, rows_of


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_log_grammar_edge_cases(spark):
    # Log lines here are made up for the test, some deliberately malformed.
    base = '10.0.0.1 - bo [03/Feb/2020:7:05:09 +0100] "GET /a HTTP/1.1" 200 17'
    lines = [base, base + ' "-" "agent"',
             base.replace(" 17", " -"), '10.0.0.1 - bo [03/Feb/2020:7:05:09 +0100] "GET /a" 200 17',
             " " + base, "", base.replace(" 17", " 99999999999999999999"),
             base.replace(" [", "\t[")]
    got = ops.parse_access_log(_lines(spark, lines)).orderBy("line_id").collect()
    assert [r.line_id for r in got] == [0, 1]
    assert got[0].content_size == 17 and got[0].date_time == "03/Feb/2020:7:05:09 +0100"
    assert tuple(got[0])[1:] == tuple(got[1])[1:]


def test_size_averages(spark):
    base = '10.0.0.1 - - [03/Feb/2020:07:05:09 +0000] "GET /a HTTP/1.1" 200 {}'
    parsed = ops.parse_access_log(_lines(spark, [base.format(3), base.format(4)]))
    assert ops.content_size_stats(parsed).first().avg_size == 3.5
    assert ops.content_size_int_stats(parsed).first().avg_size == 3


def test_empty_input_gives_null_sizes(spark):
    parsed = ops.parse_access_log(_lines(spark, ["junk"]))
    assert tuple(ops.content_size_int_stats(parsed).first()) == (None, None, None)
    assert tuple(ops.content_size_stats(parsed).first()) == (None, None, None, None)


def test_threshold_is_strict(spark):
    base = '10.0.0.{} - - [03/Feb/2020:07:05:09 +0000] "GET /a HTTP/1.1" 200 1'
    lines = [base.format(1)] * 3 + [base.format(2)] * 4
    got = rows_of(ops.frequent_clients(ops.parse_access_log(_lines(spark, lines)), n=3))
    assert set(got) == {("10.0.0.2", 4)}


def test_format_round_trip(spark, sf_mid):
    parsed = q.parse_access_log(spark, sf_mid)
    again = ops.parse_access_log(ops.format_access_log(parsed))
    assert parsed.exceptAll(again).count() == 0 and again.exceptAll(parsed).count() == 0


def test_against_sql(spark, sf_mid):
    cases = [(q.parse_access_log, ops.PARSED_LOG_SQL), (q.drop_unparsed, ops.DROP_UNPARSED_SQL),
             (q.format_access_log, ops.FORMAT_ACCESS_LOG_SQL),
             (q.content_size_stats, ops.CONTENT_SIZE_STATS_SQL),
             (q.content_size_int_stats, ops.CONTENT_SIZE_INT_STATS_SQL),
             (q.response_code_counts, ops.RESPONSE_CODE_COUNTS_SQL), (q.method_counts, ops.METHOD_COUNTS_SQL),
             (q.frequent_clients, ops.FREQUENT_CLIENTS_SQL), (q.top_endpoints, ops.TOP_ENDPOINTS_SQL),
             (q.access_log_report, ops.ACCESS_LOG_REPORT_SQL),
             (q.access_log_rdd_report, ops.ACCESS_LOG_RDD_REPORT_SQL)]
    for fn, sql in cases:
        assert_same(fn(spark, sf_mid), sql, sf_mid)


def test_odd_rows_against_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(q.parse_access_log(spark, odd), ops.PARSED_LOG_SQL, odd)
    assert_same(q.access_log_rdd_report(spark, odd), ops.ACCESS_LOG_RDD_REPORT_SQL, odd)


def test_approximations_within_bounds(spark, sf_mid):
    parsed = q.parse_access_log(spark, sf_mid).cache()
    exact = {r.response_code: r.n for r in
             parsed.groupBy("response_code").agg(F.countDistinct("ip_address").alias("n")).collect()}
    approx = {r.response_code: r.clients for r in ops.approx_distinct_clients(parsed).collect()}
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        assert approx[code] == n if n < 100 else abs(approx[code] - n) <= 0.05 * n
    sizes = sorted(r.content_size for r in parsed.select("content_size").collect())
    n = len(sizes)
    for row in ops.approx_size_quantiles(parsed).collect():
        smaller = sum(1 for s in sizes if s < row.size)
        not_larger = sum(1 for s in sizes if s <= row.size)
        assert smaller <= row.p * n + 0.001 * n and not_larger >= row.p * n - 0.001 * n
    counts = {r.endpoint: r["count"] for r in parsed.groupBy("endpoint").count().collect()}
    got = {r.endpoint: r["count"] for r in ops.approx_top_endpoints(parsed).collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in got
        if c < 0.009 * n:
            assert e not in got
    for e, c in got.items():
        assert abs(c - counts[e]) <= 0.001 * n
    parsed.unpersist()


def test_hourly_requests_match_python_parse(spark, sf_mid):
    from datetime import datetime, timezone
    parsed = q.parse_access_log(spark, sf_mid).select("date_time").collect()
    expected = {}
    for r in parsed:
        text = r.date_time.replace("\t", " ")
        try:
            t = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc)
            key = t.replace(minute=0, second=0, tzinfo=None)
        except ValueError:
            key = None
        expected[key] = expected.get(key, 0) + 1
    got = {r.hour: r["count"] for r in q.hourly_requests(spark, sf_mid).collect()}
    assert got == expected
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = {r.hour: r["count"] for r in q.hourly_requests(spark, sf_mid).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == expected


def test_reports_on_no_parsed_lines(spark):
    logs = _lines(spark, ["junk", ""])
    report = {(r.report, r.item): r.value for r in ops.access_log_report(logs).collect()}
    assert report == {("size_avg", None): None, ("size_max", None): None, ("size_min", None): None,
                      ("size_sum", None): None}
    integer = {(r.report, r.item): r.value for r in ops.access_log_rdd_report(logs).collect()}
    assert integer == {("size_avg_int", None): None, ("size_min", None): None, ("size_max", None): None}

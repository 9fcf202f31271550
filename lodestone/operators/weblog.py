"""Web access-log analytics on DataFrames of raw lines.

All reports start from ``parse_access_log``: unparsed lines are dropped from
every figure and repeated lines count each time. Each report is one
aggregation with a map-side partial aggregate, so a hot client or endpoint
(say a third of all lines) is combined inside each task before the shuffle;
the top-k reports end in ``TakeOrderedAndProject`` rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import weblog as wl


def parse_access_log(logs: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",),
                     unparsed: bool = False) -> DataFrame:
    """Parse lines into nine typed fields, dropping lines that do not match, or with
    ``unparsed`` keeping them with null fields.

    ``keep`` names input columns carried through unchanged (the line id by default).

    The pattern runs once per line: a projection rewrites the line into its
    fields, the next one splits them, and a generator emits only the parsed
    rows. There is no Filter node, so the optimizer cannot copy the regex into
    a pushed-down predicate and run it again.
    """
    kept = [c for c in keep if c in logs.columns]
    line = F.col(line_col)
    rewritten = logs.select(*kept, line.alias("_line"), wl.rewrite_fields(line).alias("_out"))
    split = rewritten.select(*kept, "_line", F.when(F.col("_out") != F.col("_line"),
                                                    F.split("_out", wl.FIELD_SEPARATOR, -1)).alias("_p"))
    whole = F.size("_p") == len(wl.LOG_FIELDS)

    def field(i: int) -> F.Column:
        return F.when(whole, F.get("_p", i)).otherwise(wl.log_group("_line", i + 1))

    row = F.struct(*[field(i).alias(n) for i, n in enumerate(wl.LOG_FIELDS[:7])],
                   field(7).try_cast("int").alias("response_code"),
                   field(8).try_cast("bigint").alias("content_size"))
    rows = split.select(*kept, F.when(F.col("_p").isNotNull(), row).alias("_r"))
    # A null array makes inline emit nothing; no lambda, so the generator stays cheap.
    emit = F.inline_outer if unparsed else F.inline
    return rows.select(*kept, emit(F.when(F.col("_r.content_size").isNotNull(), F.array("_r"))))


def drop_unparsed(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep only rows whose line parses, unchanged."""
    return logs.where(wl.is_parsed(line_col))


def format_access_log(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Render parsed rows back to Common Log Format lines (the inverse of parsing)."""
    kept = [c for c in keep if c in parsed.columns]
    line = wl.format_log_line(*(F.col(c) for c in wl.LOG_FIELDS))
    return parsed.select(*kept, line.alias("line"))


def _total_size() -> F.Column:
    """The sum of all sizes, wide enough for any number of 64-bit sizes."""
    return F.sum(F.col("content_size").cast("decimal(28,0)"))


def content_size_stats(parsed: DataFrame) -> DataFrame:
    """Mean (double), max, min and sum of the response size; nulls on no rows.

    A sum beyond 64 bits is null; the other figures hold all the same.
    """
    return parsed.agg(F.avg("content_size").alias("avg_size"),
                      F.max("content_size").alias("max_size"),
                      F.min("content_size").alias("min_size"),
                      _total_size().try_cast("bigint").alias("sum_size"))


def content_size_int_stats(parsed: DataFrame) -> DataFrame:
    """Sum divided by count truncated toward zero, min and max; nulls on no rows.

    One aggregate pass computes all three figures.
    """
    return (parsed.agg(_total_size().alias("s"), F.count(F.lit(1)).alias("n"),
                       F.min("content_size").alias("min_size"),
                       F.max("content_size").alias("max_size"))
            .select(F.when(F.col("n") > 0, F.expr("s div n")).alias("avg_size"),
                    "min_size", "max_size"))


def response_code_counts(parsed: DataFrame, max_codes: int | None = 100) -> DataFrame:
    """Requests per status code; with ``max_codes`` only the lowest codes are kept."""
    counts = parsed.groupBy("response_code").count()
    if max_codes is None:
        return counts
    return counts.orderBy("response_code").limit(max_codes)


def method_counts(parsed: DataFrame) -> DataFrame:
    """Requests per HTTP method as written (case-sensitive)."""
    return parsed.groupBy("method").count()


def frequent_clients(parsed: DataFrame, n: int = 250, limit: int | None = None) -> DataFrame:
    """Addresses with strictly more than ``n`` requests; optionally the ``limit`` smallest."""
    clients = parsed.groupBy("ip_address").count().where(F.col("count") > n)
    if limit is None:
        return clients
    return clients.orderBy("ip_address").limit(limit)


def top_endpoints(parsed: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most requested endpoints, ties by endpoint ascending, with rank 1..k."""
    return rank_endpoints(parsed.groupBy("endpoint").count(), k)


def rank_endpoints(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of ``counts`` (endpoint, count) with their rank."""
    top = counts.orderBy(F.desc("count"), F.asc("endpoint")).limit(k)
    # The window runs over at most k rows left by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("endpoint")))
    return top.select("endpoint", "count", rank.cast("int").alias("rank"))


def _report_rows(parsed: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """One grouping-sets aggregation: a count per group of each named key set
    and the size figures, with ``grouping_id`` telling the sets apart.

    Every report shares one scan, one parse and one shuffle. Each branch builds
    this same plan afresh (so all branches canonicalise alike) and Spark runs
    the exchange once and reuses it for the others.
    """
    keys = sorted({k for ks in sets.values() for k in ks})
    return (parsed.groupingSets([list(ks) for ks in sets.values()], *keys)
            .agg(F.count(F.lit(1)).alias("n"), _total_size().alias("s"),
                 F.avg("content_size").alias("avg_size"), F.max("content_size").alias("max_size"),
                 F.min("content_size").alias("min_size"), F.grouping_id().alias("g")))


def _branch(agg: DataFrame, gid: int) -> DataFrame:
    """Rows of one grouping set of the shared aggregate.

    The test reads the count and every size figure, so the optimizer can
    neither push it into the branch's Expand (a predicate on grouping columns
    alone would be) nor prune different aggregate columns per branch. All
    branches then keep one identical subplan, whose exchange runs once and is
    reused, and the log is scanned and parsed a single time. Groups always
    have ``n > 0``, so the test is exactly ``g == gid``.
    """
    figures = F.col("s") + F.col("avg_size") + F.col("max_size") + F.col("min_size")
    tag = F.when(F.col("n") > 0, F.col("g")).when(figures.isNotNull(), F.lit(-1))
    return agg.where(tag == gid)


def _totals(total: DataFrame) -> DataFrame:
    """The grand-total row, also when there is no input: the empty grouping set
    gives no row then, so a global aggregate over the (at most one) row restores
    a row of nulls."""
    return total.agg(*[F.max(c).alias(c) for c in ("n", "s", "avg_size", "max_size", "min_size")])


def _gid(keys: list[str], grouped: list[str]) -> int:
    """``grouping_id`` of a set: bit i (most significant first) is 1 when key i is not grouped."""
    value = 0
    for k in keys:
        value = (value << 1) | (0 if k in grouped else 1)
    return value


def access_log_report(logs: DataFrame, line_col: str = "line", top_k: int = 25,
                      client_threshold: int = 250) -> DataFrame:
    """One long table of the Dataset-style report: methods, top endpoints,
    frequent clients and four size figures, as (report, item, value double)."""
    parsed = parse_access_log(logs, line_col, keep=()).select("method", "endpoint", "ip_address", "content_size")
    sets = {"method": ["method"], "endpoint": ["endpoint"], "client": ["ip_address"], "total": []}
    keys = sorted({k for ks in sets.values() for k in ks})
    g = {name: _gid(keys, ks) for name, ks in sets.items()}

    def agg_of(name: str) -> DataFrame:
        return _branch(_report_rows(parsed, sets), g[name])

    methods = agg_of("method").select(
        F.lit("method").alias("report"), F.col("method").alias("item"), F.col("n").cast("double").alias("value"))
    tops = (agg_of("endpoint").orderBy(F.desc("n"), F.asc("endpoint")).limit(top_k)
            .select(F.lit("top_endpoint"), "endpoint", F.col("n").cast("double")))
    clients = (agg_of("client").where(F.col("n") > client_threshold)
               .select(F.lit("frequent_client"), "ip_address", F.col("n").cast("double")))
    sizes = _totals(agg_of("total")).selectExpr(
        "stack(4, 'size_avg', avg_size, 'size_max', CAST(max_size AS DOUBLE),"
        " 'size_min', CAST(min_size AS DOUBLE), 'size_sum', CAST(s AS DOUBLE)) AS (report, value)")
    sizes = sizes.select("report", F.lit(None).cast("string"), "value")
    cols = ["report", "item", "value"]
    return methods.unionByName(tops.toDF(*cols)).unionByName(clients.toDF(*cols)).unionByName(sizes.toDF(*cols))


def log_totals(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Totals behind the web log report, one row per method, endpoint and client and one over all lines.

    Each line adds to four of them in one aggregation, which a stream can keep as well.
    """
    parsed = parse_access_log(logs, line_col, keep=())
    groups = [("method", F.col("method")), ("top_endpoint", F.col("endpoint")), ("frequent_client", F.col("ip_address")),
              ("size", F.lit(None).cast("string"))]
    parts = F.array(*[F.struct(F.lit(name).alias("report"), item.alias("item"),
                               F.when(F.lit(name == "size"), F.col("content_size")).alias("content_size")) for name, item in groups])
    return parsed.select(F.inline(parts)).groupBy("report", "item").agg(
        F.count(F.lit(1)).alias("count"), _total_size().alias("total"), F.max("content_size").alias("largest"),
        F.min("content_size").alias("smallest"))


def report_of_totals(totals: DataFrame, top_k: int = 25, client_threshold: int = 250) -> DataFrame:
    """The rows of ``access_log_report`` from ``log_totals``."""
    value = F.col("count").cast("double").alias("value")
    part = lambda name: totals.where(F.col("report") == name)
    methods = part("method").select("report", "item", value)
    tops = part("top_endpoint").orderBy(F.desc("count"), F.asc("item")).limit(top_k).select("report", "item", value)
    clients = part("frequent_client").where(F.col("count") > client_threshold).select("report", "item", value)
    total = part("size").agg(*[F.max(c).alias(c) for c in ("count", "total", "largest", "smallest")])
    sizes = total.selectExpr("stack(4, 'size_avg', CAST(total AS DOUBLE) / count, 'size_max', CAST(largest AS DOUBLE),"
                             " 'size_min', CAST(smallest AS DOUBLE), 'size_sum', CAST(total AS DOUBLE)) AS (report, value)")
    return methods.union(tops).union(clients).union(sizes.select("report", F.lit(None).cast("string").alias("item"), "value"))


def access_log_rdd_report(logs: DataFrame, line_col: str = "line", top_k: int = 10,
                          client_threshold: int = 10, client_limit: int = 100,
                          max_codes: int = 100) -> DataFrame:
    """The integer report: truncated average, min and max size, status counts,
    the first addresses with many requests and the top endpoints, as
    (report, item, value bigint)."""
    parsed = parse_access_log(logs, line_col, keep=()).select("response_code", "endpoint", "ip_address", "content_size")
    sets = {"status": ["response_code"], "endpoint": ["endpoint"], "client": ["ip_address"], "total": []}
    keys = sorted({k for ks in sets.values() for k in ks})
    g = {name: _gid(keys, ks) for name, ks in sets.items()}

    def agg_of(name: str) -> DataFrame:
        return _branch(_report_rows(parsed, sets), g[name])

    cols = ["report", "item", "value"]
    sizes = _totals(agg_of("total")).selectExpr(
        "stack(3, 'size_avg_int', CASE WHEN n > 0 THEN s div n END, 'size_min', min_size,"
        " 'size_max', max_size) AS (report, value)")
    sizes = sizes.select("report", F.lit(None).cast("string").alias("item"), F.col("value").cast("bigint"))
    codes = (agg_of("status").orderBy("response_code").limit(max_codes)
             .select(F.lit("status"), F.col("response_code").cast("string"), F.col("n")))
    clients = (agg_of("client").where(F.col("n") > client_threshold)
               .orderBy("ip_address").limit(client_limit)
               .select(F.lit("client"), "ip_address", F.lit(None).cast("bigint")))
    tops = (agg_of("endpoint").orderBy(F.desc("n"), F.asc("endpoint")).limit(top_k)
            .select(F.lit("top_endpoint"), "endpoint", F.col("n")))
    return sizes.unionByName(codes.toDF(*cols)).unionByName(clients.toDF(*cols)).unionByName(tops.toDF(*cols))


def _utc_moment(seconds: F.Column) -> F.Column:
    """Epoch seconds as UTC time without a zone, untouched by the session's clock changes."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def request_time_utc(date_time: F.Column) -> F.Column:
    """The request time as a UTC ``timestamp_ntz``, the line's own offset applied.

    Times like ``10/Mar/2026:3:18:11 -0500`` (one-digit hours included) parse;
    anything else gives null. The result does not depend on the session time zone.
    """
    text = F.regexp_replace(date_time, r"\s", " ")
    instant = F.try_to_timestamp(text, F.lit("d/MMM/yyyy:H:mm:ss Z"))
    return _utc_moment(instant.cast("bigint"))


def hourly_requests(parsed: DataFrame) -> DataFrame:
    """Parsed requests per UTC hour (``hour`` is the hour's start); times that do
    not parse form a null hour. One partial aggregate per task, then one shuffle."""
    t = request_time_utc(F.col("date_time"))
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return parsed.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def with_request_seconds(parsed: DataFrame, name: str = "seconds") -> DataFrame:
    """Add the epoch seconds of ``date_time``, null if it is no real moment.

    The parts come out of a generator, so that the pattern runs once per row.
    """
    parts = parsed.select("*", F.inline(F.array(F.struct(wl.moment_parts(F.col("date_time")).alias("_parts")))))
    return parts.withColumn(name, wl.moment_seconds(F.col("_parts"))).drop("_parts")


def sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client: its requests by time, cut where more than ``gap_seconds`` pass without one.

    Requests without a real time are left out. All requests of a client within one span of
    ``gap_seconds`` are in one visit, so they are combined first, in each task. A busy
    client then has one row per span, and only these are put in order.
    """
    timed = with_request_seconds(parsed.select("ip_address", "date_time"), "s")
    spans = timed.groupBy("ip_address", F.floor(F.col("s") / gap_seconds).alias("span")).agg(
        F.min("s").alias("first"), F.max("s").alias("last"), F.count(F.lit(1)).alias("requests")).where(F.col("first").isNotNull())
    in_order = Window.partitionBy("ip_address").orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_seconds, F.lit(True))
    visits = spans.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return visits.groupBy("ip_address", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"), F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("requests").alias("requests")).drop("visit")


def broken_links(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests answered 404 per endpoint and referring page, with the exact number of different clients."""
    missing = parse_access_log(logs, line_col, keep=(line_col,)).where("response_code = 404")
    referer = wl.referer(F.col(line_col)).alias("referer")
    return missing.select("endpoint", referer, "ip_address").groupBy("endpoint", "referer").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip_address").alias("clients"))


def approx_distinct_clients(parsed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct client addresses per status code.

    A theta sketch per code is exact while a code has fewer than
    ``2**lg_nom_entries`` addresses and stays within about 1% (three standard
    errors at the default) above that. Sketches merge map-side, so the shuffle
    carries one small sketch per code and task, whatever the skew.
    """
    return (parsed.groupBy("response_code")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("ip_address", lg_nom_entries)).alias("clients")))


def approx_size_quantiles(parsed: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the response size, each a size that occurs.

    ``percentile_approx`` keeps a mergeable summary with rank error
    ``1/accuracy`` of the row count; no rows means no output rows.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = parsed.agg(F.percentile_approx("content_size", probs, accuracy).alias("q"),
                   F.count(F.lit(1)).alias("n"))
    return (q.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("size"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.size").cast("bigint").alias("size")))


def heavy_hitters(df: DataFrame, item_col: str, share: float, low_share: float,
                  error_share: float, out_col: str) -> DataFrame:
    """Items whose count is at least ``share`` of all rows, with approximate counts.

    Uses a frequent-items sketch (``approx_top_k``) whose map size keeps the
    count error below ``error_share`` of the rows and below half the gap between
    ``share`` and ``low_share``; items are reported when the estimate clears the
    midpoint of the two shares. The sketch merges map-side.
    """
    tolerance = min(error_share, (share - low_share) / 2.0)
    tracked = 1
    while 3.5 / tracked > tolerance:
        tracked *= 2
    k = int(1.0 / low_share) + 1
    cut = (share + low_share) / 2.0
    sketch = df.agg(F.expr(f"approx_top_k({item_col}, {k}, {tracked})").alias("top"),
                    F.count(F.lit(1)).alias("n"))
    return (sketch.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") >= F.col("n") * F.lit(cut))
            .select(F.col("t.item").alias(out_col), F.col("t.count").cast("bigint").alias("count")))


def approx_top_endpoints(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Endpoints taking at least ``share`` of parsed requests, with approximate counts."""
    return heavy_hitters(parsed, "endpoint", share, share * 0.9, share * 0.1, "endpoint")


# Expected-result SQL (DuckDB) over a view ``access_log``: the parsed lines.
# RE2 classes are spelled out because its \s lacks the vertical tab.
_WS = r"[ \t\n\x0B\f\r]"
_NS = r"[^ \t\n\x0B\f\r]"
LOG_PATTERN_RE2 = (f'^({_NS}+) ({_NS}+) ({_NS}+) \\[([A-Za-z0-9_:/]+{_WS}[+\\-][0-9]{{4}})\\] '
                   f'"({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]{{3}}) ([0-9]+)')
PARSED_LOG_SQL = f"""
SELECT line_id,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 1) AS ip_address,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 2) AS client_identd,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 3) AS user_id,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 4) AS date_time,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 5) AS method,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 6) AS endpoint,
       regexp_extract(line, '{LOG_PATTERN_RE2}', 7) AS protocol,
       CAST(regexp_extract(line, '{LOG_PATTERN_RE2}', 8) AS INTEGER) AS response_code,
       TRY_CAST(regexp_extract(line, '{LOG_PATTERN_RE2}', 9) AS BIGINT) AS content_size
FROM access_log
WHERE TRY_CAST(regexp_extract(line, '{LOG_PATTERN_RE2}', 9) AS BIGINT) IS NOT NULL
"""

DROP_UNPARSED_SQL = f"""
SELECT line_id, line FROM access_log
WHERE TRY_CAST(regexp_extract(line, '{LOG_PATTERN_RE2}', 9) AS BIGINT) IS NOT NULL
"""

FORMAT_ACCESS_LOG_SQL = f"""
SELECT line_id, ip_address || ' ' || client_identd || ' ' || user_id || ' [' || date_time || '] "'
       || method || ' ' || endpoint || ' ' || protocol || '" ' || CAST(response_code AS VARCHAR)
       || ' ' || CAST(content_size AS VARCHAR) AS line
FROM ({PARSED_LOG_SQL})
"""

CONTENT_SIZE_STATS_SQL = f"""
SELECT avg(content_size)::DOUBLE AS avg_size, max(content_size) AS max_size,
       min(content_size) AS min_size, sum(content_size)::BIGINT AS sum_size
FROM ({PARSED_LOG_SQL})
"""

CONTENT_SIZE_INT_STATS_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN (sum(content_size) // count(*))::BIGINT END AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM ({PARSED_LOG_SQL})
"""

RESPONSE_CODE_COUNTS_SQL = f"""
SELECT response_code, count(*) AS count FROM ({PARSED_LOG_SQL})
GROUP BY response_code ORDER BY response_code LIMIT 100
"""

METHOD_COUNTS_SQL = f"""
SELECT method, count(*) AS count FROM ({PARSED_LOG_SQL}) GROUP BY method
"""

FREQUENT_CLIENTS_SQL = f"""
SELECT ip_address, count(*) AS count FROM ({PARSED_LOG_SQL})
GROUP BY ip_address HAVING count(*) > 250
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count, CAST(row_number() OVER (ORDER BY count DESC, endpoint) AS INTEGER) AS rank
FROM (SELECT endpoint, count(*) AS count FROM ({PARSED_LOG_SQL}) GROUP BY endpoint)
ORDER BY count DESC, endpoint LIMIT 25
"""

ACCESS_LOG_REPORT_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT 'method' AS report, method AS item, count(*)::DOUBLE AS value FROM p GROUP BY method
UNION ALL
SELECT 'top_endpoint', endpoint, count::DOUBLE FROM (
  SELECT endpoint, count(*) AS count FROM p GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 25)
UNION ALL
SELECT 'frequent_client', ip_address, count(*)::DOUBLE FROM p GROUP BY ip_address HAVING count(*) > 250
UNION ALL SELECT 'size_avg', NULL, avg(content_size)::DOUBLE FROM p
UNION ALL SELECT 'size_max', NULL, max(content_size)::DOUBLE FROM p
UNION ALL SELECT 'size_min', NULL, min(content_size)::DOUBLE FROM p
UNION ALL SELECT 'size_sum', NULL, sum(content_size)::DOUBLE FROM p
"""

ACCESS_LOG_RDD_REPORT_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT 'size_avg_int' AS report, NULL AS item,
       CASE WHEN count(*) > 0 THEN (sum(content_size) // count(*))::BIGINT END AS value FROM p
UNION ALL SELECT 'size_min', NULL, min(content_size) FROM p
UNION ALL SELECT 'size_max', NULL, max(content_size) FROM p
UNION ALL SELECT 'status', CAST(response_code AS VARCHAR), n FROM (
  SELECT response_code, count(*) AS n FROM p GROUP BY response_code ORDER BY response_code LIMIT 100)
UNION ALL SELECT 'client', ip_address, NULL FROM (
  SELECT ip_address FROM p GROUP BY ip_address HAVING count(*) > 10 ORDER BY ip_address LIMIT 100)
UNION ALL SELECT 'top_endpoint', endpoint, n FROM (
  SELECT endpoint, count(*) AS n FROM p GROUP BY endpoint ORDER BY n DESC, endpoint LIMIT 10)
"""

_NUMBERED_MONTHS = "strpos('JanFebMarAprMayJunJulAugSepOctNovDec', t[2]) // 3 + 1"
# Epoch seconds of each parsed line with a real time.
TIMED_LOG_SQL = f"""
SELECT *, epoch(day)::BIGINT + t[4]::BIGINT * 3600 + t[5]::BIGINT * 60 + t[6]::BIGINT
          - (t[7] || '1')::BIGINT * (t[8][1:2]::BIGINT * 3600 + t[8][3:4]::BIGINT * 60) AS seconds
FROM (SELECT *, TRY_CAST(t[3] || '-' || lpad(({_NUMBERED_MONTHS})::VARCHAR, 2, '0') || '-' || t[1] AS DATE) AS day
      FROM (SELECT *, regexp_extract_all(date_time, '[0-9]+|[A-Za-z]+|[+-]') AS t FROM ({PARSED_LOG_SQL})
            WHERE regexp_matches(date_time, '^[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:'
                                 '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{_WS}[+-](0[0-9][0-5][0-9]|1[0-7][0-5][0-9]|1800)$')))
WHERE day IS NOT NULL
"""
SESSIONS_SQL = f"""
SELECT ip_address, make_timestamp(min(seconds) * 1000000) AS session_start, make_timestamp(max(seconds) * 1000000) AS session_end,
       count(*) AS requests
FROM (SELECT *, sum(begins) OVER (PARTITION BY ip_address ORDER BY seconds, line_id) AS visit
      FROM (SELECT *, CASE WHEN seconds - lag(seconds) OVER (PARTITION BY ip_address ORDER BY seconds, line_id) <= 1800
                           THEN 0 ELSE 1 END AS begins FROM ({TIMED_LOG_SQL})))
GROUP BY ip_address, visit
"""
BROKEN_LINKS_SQL = f"""
SELECT endpoint, referer, count(*) AS requests, count(DISTINCT ip_address) AS clients
FROM (SELECT p.endpoint, p.ip_address,
             nullif(nullif(regexp_extract(substr(l.line, length(regexp_extract(l.line, '{LOG_PATTERN_RE2}', 0)) + 1),
                                          '^ "([^"]*)"', 1), ''), '-') AS referer
      FROM ({PARSED_LOG_SQL}) p JOIN access_log l USING (line_id) WHERE p.response_code = 404)
GROUP BY endpoint, referer
"""
LOADED_PER_DAY_SQL = f"""
SELECT l.source, CAST(make_timestamp(t.seconds * 1000000) AS DATE) AS day, count(*) AS lines
FROM access_log l LEFT JOIN ({TIMED_LOG_SQL}) t USING (line_id) GROUP BY 1, 2
"""

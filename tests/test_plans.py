"""Physical-plan checks: Python only where mail is decoded, top-k without a
global sort, one scan for a report, and only needed columns read."""

import contextlib
import io
import re

from lodestone.plans import features, mail, purchases, text, weblog


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_outside_mail(spark, sf_small):
    for fn in (weblog.access_log_report, weblog.top_endpoints, weblog.parse_access_log, text.word_count,
               text.clean_text, text.hashing_tf, purchases.purchase_stats, features.train_test_split,
               weblog.approx_distinct_clients, text.approx_term_frequencies):
        plan = _plan(fn(spark, sf_small))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, fn.__name__
    mail_plan = _plan(mail.load_labelled_mail(spark, sf_small))
    assert "ArrowEvalPython" in mail_plan and "BatchEvalPython" not in mail_plan


def test_top_k_uses_take_ordered(spark, sf_small):
    for fn in (weblog.top_endpoints, text.top_words):
        plan = _plan(fn(spark, sf_small))
        assert "TakeOrderedAndProject" in plan, fn.__name__


def test_scans_read_only_needed_columns(spark, sf_small):
    for fn, schema in ((weblog.top_endpoints, "struct<line:string>"), (text.word_count, "struct<text:string>"),
                       (purchases.purchase_stats, "struct<body:string>")):
        schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*>)", _plan(fn(spark, sf_small))))
        assert schemas == {schema}, (fn.__name__, schemas)


def test_report_scans_log_once(spark, sf_small):
    df = weblog.access_log_report(spark, sf_small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert final.count("ReusedExchange") == 3


def test_hot_keys_are_combined_before_the_shuffle(spark):
    # A client sending a third of all lines, made up for the test.
    hot = '203.0.113.7 - - [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 5'
    lines = [hot] * 300 + [f'10.0.0.{i} - - [01/Mar/2026:00:00:00 +0000] "GET /b{i} HTTP/1.1" 200 5'
                           for i in range(600)]
    logs = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(6)
    from lodestone.operators import weblog as ops
    clients = ops.frequent_clients(ops.parse_access_log(logs), n=250)
    plan = _plan(clients)
    assert "partial_count" in plan and plan.index("partial_count") < plan.rindex("Exchange")
    assert [tuple(r) for r in clients.collect()] == [("203.0.113.7", 300)]


def test_search_releases_its_cache(spark, sf_small):
    from lodestone.operators import classify as cl
    from lodestone.plans import classify as pc
    train, _ = cl.cover_frames(spark.read.parquet(f"{sf_small}/cover_samples.parquet"), pc.COVER_FEATURES)
    cl.tune_trees(spark, train, lambda i, b, d: cl.decision_tree(i, d, b),
                  grid={"impurity": ("gini",), "max_bins": (32,), "max_depth": (3,)})
    assert not train.is_cached

from pyspark.sql import functions as F

from lodestone.operators import purchases, text, weblog
from lodestone.streaming import jobs

from tests.support import rows_of


def _two_halves(spark, df, key, root):
    half = F.pmod(F.xxhash64(key), F.lit(2))
    return [df.where(half == i) for i in (0, 1)]


def _run_twice(spark, df, key, tmp_path, schema, start):
    source = str(tmp_path / "src")
    checkpoint = str(tmp_path / "checkpoint")
    for i, part in enumerate(_two_halves(spark, df, key, source)):
        part.write.parquet(f"{source}/part{i}")
        jobs.run(start(jobs.read_stream(spark, f"{source}/*", schema, files_per_trigger=1), checkpoint))
    # A third start with no new files must not change the result.
    jobs.run(start(jobs.read_stream(spark, f"{source}/*", schema), checkpoint))


def test_status_counts_survive_restart(spark, data_root, tmp_path):
    logs = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    out = str(tmp_path / "out")
    _run_twice(spark, logs, "line_id", tmp_path, jobs.ACCESS_LOG_SCHEMA,
               lambda s, c: jobs.start_changelog(jobs.status_counts(s), out, c))
    got = jobs.read_changelog(spark, out, ["response_code"], "response_code int, count bigint")
    assert rows_of(got) == rows_of(weblog.response_code_counts(weblog.parse_access_log(logs), None))


def test_top_endpoints_survive_restart(spark, data_root, tmp_path):
    logs = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    out = str(tmp_path / "top")
    _run_twice(spark, logs, "line_id", tmp_path, jobs.ACCESS_LOG_SCHEMA,
               lambda s, c: jobs.start_changelog(jobs.endpoint_counts(s), out, c))
    got = jobs.read_top_endpoints(spark, out)
    assert rows_of(got) == rows_of(weblog.top_endpoints(weblog.parse_access_log(logs), 25))


def test_word_and_purchase_counts_survive_restart(spark, data_root, tmp_path):
    corpus = spark.read.parquet(f"{data_root}/odd/corpus_lines.parquet")
    out = str(tmp_path / "words")
    _run_twice(spark, corpus, "line_id", tmp_path / "w", jobs.CORPUS_SCHEMA,
               lambda s, c: jobs.start_changelog(jobs.word_counts(s), out, c))
    got = jobs.read_changelog(spark, out, ["word"], "word string, count bigint")
    assert rows_of(got) == rows_of(text.word_count(corpus))
    events = spark.read.parquet(f"{data_root}/odd/purchase_events.parquet")
    out = str(tmp_path / "purchases")
    _run_twice(spark, events, "event_id", tmp_path / "p", jobs.PURCHASE_EVENT_SCHEMA,
               lambda s, c: jobs.start_changelog(jobs.purchase_counts(s), out, c))
    keys = list(purchases.REPORT_KEYS)
    got = jobs.read_changelog(spark, out, keys,
                              "productCategory string, paymentType string, buyingLocation string, "
                              "numOrders bigint, minOrder double, maxOrder double")
    assert rows_of(got) == rows_of(purchases.purchase_stats(purchases.parse_events(events)))


def test_batches_are_cut_by_size(spark, tmp_path):
    source = str(tmp_path / "source")
    lines = spark.range(40, numPartitions=4).select(F.col("id").alias("line_id"), F.lit("a.txt").alias("path"),
                                                    F.lit(0).alias("line_no"), F.lit("one two").alias("text"))
    lines.write.parquet(source)
    for limit, batches in ((2**30, 1), (1, 4)):  # a batch takes one file at least
        out, checkpoint = (str(tmp_path / f"{n}{limit}") for n in ("out", "checkpoint"))
        stream = jobs.read_stream(spark, source, jobs.CORPUS_SCHEMA, bytes_per_trigger=limit)
        jobs.run(jobs.start_changelog(jobs.word_counts(stream), out, checkpoint))
        assert len(list((tmp_path / f"checkpoint{limit}" / "offsets").glob("[0-9]*"))) == batches
        assert rows_of(jobs.read_changelog(spark, out, ["word"], "word string, count bigint")) == rows_of(text.word_count(lines))


def test_spam_scoring_stream_matches_batch(spark, sf_mid, tmp_path):
    from lodestone.operators.mail import drop_empty_text, mail_texts
    from lodestone.plans.classify import fit_spam_model, labelled_mail
    model, _ = fit_spam_model(labelled_mail(spark, sf_mid))
    model.write().save(str(tmp_path / "model"))
    files = spark.read.parquet(f"{sf_mid}/mail_files.parquet")
    out = str(tmp_path / "scores")
    _run_twice(spark, files, "file_name", tmp_path / "m", jobs.MAIL_FILE_SCHEMA,
               lambda s, c: jobs.start_spam_scoring(spark, s, str(tmp_path / "model"), out, c))
    streamed = spark.read.parquet(out)
    batch = model.transform(drop_empty_text(mail_texts(files))).select("file_name", "prediction")
    assert rows_of(streamed) == rows_of(batch)

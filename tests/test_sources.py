import os

import pytest
from pyspark.sql import functions as F

from lodestone.plans import exports, wordcount
from lodestone.sources import readers, writers

from tests.support import rows_of


def _write(path, name, text):
    os.makedirs(os.path.dirname(os.path.join(path, name)), exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_text_dir_takes_direct_txt_only(spark, tmp_path):
    root = str(tmp_path / "corpus")
    _write(root, "p0/a.txt", "one two\n\n  \n")
    _write(root, "p0/b.md", "skip me\n")
    _write(root, "p0/notes/c.txt", "skip too\n")
    _write(root, "p1/d.txt", " Lead\n")
    got = sorted(r.value for r in readers.read_text_dir(spark, root).collect())
    assert got == sorted(["one two", "", "  ", " Lead"])
    counts = dict(tuple(r) for r in wordcount.corpus_word_count(spark, root).collect())
    assert counts == {"one": 1, "two": 1, "": 2, "Lead": 1}


def test_read_delimited_cuts_every_tab(spark, tmp_path):
    path = str(tmp_path / "p.tsv")
    _write(str(tmp_path), "p.tsv", "P1\thello\tYES\nP2\t\tNO\nP3\ta\tb\tMAYBE\n")
    got = [tuple(r) for r in readers.read_delimited(spark, path, ("passage", "text", "class")).orderBy("passage").collect()]
    assert got == [("P1", "hello", "YES"), ("P2", None, "NO"), ("P3", "a", "b")]


def test_read_feature_csv_skips_header_and_reads_nulls(spark, tmp_path):
    _write(str(tmp_path), "c.csv", "whatever,header\n7,1.5,,2.0\n")
    df = readers.read_feature_csv(spark, str(tmp_path / "c.csv"), n_features=2)
    assert df.columns == ["sample_id", "f0", "f1", "label"]
    assert [tuple(r) for r in df.collect()] == [(7, 1.5, None, 2.0)]


def test_read_mail_dir_keeps_bytes(spark, tmp_path):
    data = b"From x\r\nSubject: \xe9\r\n\r\nbody"
    (tmp_path / "m1.eml").write_bytes(data)
    got = readers.read_mail_dir(spark, str(tmp_path)).collect()
    assert [(r.file_name, bytes(r.content)) for r in got] == [("m1.eml", data)]


def test_read_json_marks_corrupt_lines(spark, tmp_path):
    # The second line is deliberately truncated JSON, made up for the test.
    _write(str(tmp_path), "e.json", '{"orderTotal": 5, "productCategory": "A"}\n{"orderTotal": 5.5,\n')
    df = readers.read_json(spark, str(tmp_path / "e.json"))
    rows = sorted(df.collect(), key=lambda r: r._corrupt_record or "")
    assert rows[0]._corrupt_record is None and rows[0].productCategory == "A"
    assert rows[1]._corrupt_record == '{"orderTotal": 5.5,' and rows[1].orderTotal is None


def test_writers_round_trip_and_refuse_existing(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("", 2), ("ünï", 3)], "word string, count bigint")
    for fmt, write, read in [("parquet", writers.write_parquet, lambda p: spark.read.parquet(p)),
                             ("json", writers.write_json, lambda p: spark.read.json(p, schema=df.schema)),
                             ("avro", writers.write_avro, lambda p: writers.read_avro(spark, p))]:
        path = write(df, str(tmp_path / fmt))
        assert rows_of(read(path)) == rows_of(df)
        with pytest.raises(Exception):
            write(df, path)
        write(df, path, mode="overwrite")
    path = writers.write_csv(df, str(tmp_path / "csv"))
    back = rows_of(spark.read.csv(path, schema=df.schema))
    assert back == rows_of(df.select(F.when(F.col("word") != "", F.col("word")).alias("word"), "count")) or \
        back == rows_of(df)


def test_export_formats_one_file_each(spark, tmp_path):
    df = spark.range(100).select(F.col("id").cast("string").alias("word"), F.col("id").alias("count"))
    paths = writers.export_formats(df.repartition(5), str(tmp_path / "out"))
    summary = {r.format: (r.data_files, r.rows) for r in wordcount.export_summary(spark, paths).collect()}
    assert summary == {f: (1, 100) for f in ("csv", "json", "parquet", "avro")}
    with pytest.raises(Exception):
        writers.export_formats(df, str(tmp_path / "out"))


def test_run_text_makes_new_folders(spark, tmp_path):
    df = spark.createDataFrame([("kalo", 17), ("", 3)], "word string, count bigint")
    a = writers.write_run_text(df, str(tmp_path))
    b = writers.write_run_text(df, str(tmp_path))
    assert a != b and os.path.isdir(os.path.join(a, "txt"))
    assert sorted(r.value for r in readers.read_lines(spark, a + "/txt").collect()) == ["(,3)", "(kalo,17)"]


def test_export_queries_against_sql(spark, sf_mid):
    from tests.support import assert_same
    from lodestone.operators import purchases, weblog
    assert_same(exports.write_json(spark, sf_mid), purchases.PURCHASE_STATS_SQL, sf_mid)
    assert_same(exports.write_parquet(spark, sf_mid), weblog.PARSED_LOG_SQL, sf_mid)
    assert_same(exports.write_avro(spark, sf_mid), exports.DIRECT_TXT_WORD_COUNT_SQL, sf_mid)
    assert_same(exports.write_run_text(spark, sf_mid), exports.WRITE_RUN_TEXT_SQL, sf_mid)
    assert_same(exports.write_csv(spark, sf_mid), exports.WRITE_CSV_SQL, sf_mid)

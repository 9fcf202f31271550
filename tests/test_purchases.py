from lodestone.operators import purchases as ops
from lodestone.plans import purchases as q
from lodestone.sources.readers import read_json

from tests.support import assert_same, rows_of


def test_purchase_report_against_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd"):
        assert_same(q.purchase_stats(spark, folder), ops.PURCHASE_STATS_SQL, folder)
        assert_same(q.sql_over_views(spark, folder), ops.PURCHASE_STATS_SQL, folder)


def test_declared_schema_equals_inference(spark, sf_mid, tmp_path):
    events = spark.read.parquet(f"{sf_mid}/purchase_events.parquet")
    events.select("body").write.text(str(tmp_path / "j"))
    inferred = read_json(spark, str(tmp_path / "j"))
    declared = ops.parse_events(events)
    assert inferred.schema.simpleString() == declared.schema.simpleString()
    assert rows_of(inferred) == rows_of(declared)
    assert rows_of(q.purchase_stats_job(spark, str(tmp_path / "j"))) == rows_of(q.purchase_stats(spark, sf_mid))


def test_invalid_body_counts_as_null_group(spark):
    # Event bodies made up for the test; two are deliberately broken JSON.
    events = spark.createDataFrame([(1, '{"productCategory": "A", "paymentType": "Cash", "buyingLocation": "X",'
                                        ' "orderTotal": 3}'), (2, '{"productCategory": "A"'), (3, "not json")],
                                   "event_id long, body string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ops.purchase_stats(ops.parse_events(events)).collect()}
    assert got == {("A", "Cash", "X"): (1, 3.0, 3.0), (None, None, None): (2, None, None)}


def test_preview_rows_exist(spark, sf_mid):
    rows = q.preview(spark, sf_mid).collect()
    table = rows_of(spark.read.parquet(f"{sf_mid}/purchase_events.parquet"))
    assert len(rows) == 20 and all(tuple(r) in table for r in rows)

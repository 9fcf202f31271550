"""Each pipeline stage on small tables with odd rows. All texts are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark):
    """Labels that trust every third document."""
    path = tmp_path_factory.mktemp("tables")
    spark.range(0, 90, 3).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(12)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 400, 80)) for _ in range(90)]
    texts[40] = texts[41] + " end"
    texts[50] += " password=notARealOne1"
    rows = [(i, f"s{i % 2}", "en", len(t), t) for i, t in enumerate(texts)]
    rows += [(90, None, None, None, None), (91, "s0", "en", 0, ""), (92, "s0", "en", 9, "too short"), rows[60]]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string")
    clashing = ["found", "copies", "copy", "row", "quality", "word", "size", "taken", "component_id", "ids"]
    return table.select("*", *(F.lit("kept as it is").alias(name) for name in clashing))


@pytest.mark.parametrize("number", range(5))
def test_stages_take_clashing_columns_and_empty_tables(spark, docs, folder, number):
    name, stage = corpus_pipeline.STAGES[number]
    found = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name == "packing":
        assert {r.doc_id for r in found.collect()} == set(range(93))
        return
    assert found.schema.names == docs.schema.names and found.where("copy <> 'kept as it is'").count() == 0
    rows = found.collect()
    ids = sorted(r.doc_id for r in rows)
    if name == "quality rules":
        assert ids == sorted([*range(90), 60])
    if name == "near copies":
        assert ids == sorted([i for i in range(93) if i != 41] + [60])
    if name == "secrets":
        assert ids == sorted([*range(93), 60])
        original = {r.doc_id: r.text for r in docs.collect()}
        assert {r.doc_id for r in rows if r.text != original[r.doc_id]} == {50}
        assert not any("notARealOne1" in (r.text or "") for r in rows)
    if name == "source mixture":
        assert 1.2 * 91 < len(rows) < 1.8 * 91 and set(ids) <= set(range(90)) | {92}

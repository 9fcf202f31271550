from lodestone.__main__ import main

from tests.support import rows_of


def test_runner_writes_a_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    main(["weblog.top_endpoints", sf_small, "--out", out], stop=False)
    from lodestone.plans import weblog
    assert rows_of(spark.read.parquet(out)) == rows_of(weblog.top_endpoints(spark, sf_small))


def test_runner_takes_job_results(spark, sf_small, tmp_path):
    out = str(tmp_path / "lens")
    main(["classify.lens_classifier_job", sf_small, "--out", out], stop=False)
    assert spark.read.parquet(out).columns[-2:] == ["prediction", "result"]

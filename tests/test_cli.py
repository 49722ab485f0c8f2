"""The command line: listing jobs, running one into a folder, publishing."""

from __future__ import annotations

import os

from budgetmart.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("budget_vs_actual", "fact_expenses", "rate_table", "conversion_drift"):
        assert name in out
    assert len(job_names()) >= 70


def test_run_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "rates")
    assert main(["run", "rate_table", "--tables", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["currency", "rate", "rated_at"]
    assert written.filter("currency = 'EUR'").count() == 1


def test_publish_writes_the_seven_outputs(small_dir, scratch):
    out = os.path.join(scratch, "published")
    assert main(["publish", "--tables", small_dir, "--out", out]) == 0
    for name in ("gold_df", "dim_date", "dim_department", "dim_country", "dim_category", "dim_project",
                 "fact_expenses"):
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))

"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest

from shopmart.__main__ import available_jobs, main
from shopmart.sources import versions


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert "rpt_customer_segments" in jobs and "build_marts" in jobs
    for name, fn in jobs.items():
        assert name in out
        assert fn.__doc__


def test_runs_a_job_into_parquet(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/report"
    assert main(["rpt_category_performance", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["category", "product_count", "total_units_sold", "total_revenue", "total_profit"]
    assert written.count() > 0


def test_date_and_stored_target(spark, data_root, scratch_dir):
    data_dir, target, out = f"{data_root}/sf0.001", f"{scratch_dir}/target", f"{scratch_dir}/out"
    assert main(["activity_status", data_dir, "--as-of", "2035-01-01", "--out", out]) == 0
    assert {r.activity_status for r in spark.read.parquet(out).collect()} == {"Churned", "Never Ordered"}
    results = []
    for _ in range(2):
        assert main(["incremental_orders", data_dir, "--target", target, "--out", out]) == 0
        results.append((sorted(spark.read.parquet(out).collect(), key=lambda r: r.order_id), versions.list_versions(spark, f"{target}/_state")))
    assert results[0] == results[1] and results[0][1] == [1]
    with pytest.raises(SystemExit):
        main(["order_totals", data_dir, "--target", target])

"""The command-line runner and the importance ranking."""

from __future__ import annotations

from riskframe.__main__ import main


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "rates")
    main(["cohort_policy_rates", sf001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"policy_type", "customers", "high_risk", "rate_pct"}

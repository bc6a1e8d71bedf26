"""Run one job from the command line.

    python -m riskframe cohort_policy_rates /data/tables
    python -m riskframe score_portfolio /data/tables --output /shared/scored --master yarn

Without ``--output`` the first rows are printed; with it the result is
written as parquet. Under ``spark-submit`` the session of the submission is
used.
"""

from __future__ import annotations

import argparse

from riskframe.plans import find_job
from riskframe.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskframe", description="Run a riskframe job on a folder of tables.")
    parser.add_argument("job", help="job name, e.g. cohort_policy_rates or batch_risk_analysis")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as parquet here instead of printing it")
    parser.add_argument("--master", default="local[*]", help="Spark master when not run by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Loading CSV export lines into the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import PORTFOLIO_COLUMNS
from riskframe.session import new_output_path
from riskframe.sources import intake
from riskframe.sources.tables import read_table


def ingest_intake_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export lines into a portfolio table, one row per customer (latest load wins), and return it.

    Rejected lines go to the table ``<path>-quarantine`` beside it.
    """
    path = new_output_path(spark, "intake")
    intake.load_into_table(read_table(spark, data_dir, "intake_lines"), path, f"{path}-quarantine")
    stored = intake.stored_portfolio(spark, path)
    if stored is None:  # no valid line at all
        return intake.ingest(read_table(spark, data_dir, "intake_lines"))
    return stored.select(*PORTFOLIO_COLUMNS)


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines rejected by the loader, with file, line number and reason."""
    return intake.quarantine(intake.parse_lines(read_table(spark, data_dir, "intake_lines")))

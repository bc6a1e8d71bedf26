"""Read the input tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine stored columns of a portfolio CSV export, in file order.
PORTFOLIO_SCHEMA = (
    "customer_id BIGINT, age INT, annual_income DOUBLE, health_score DOUBLE, has_chronic_disease INT, "
    "past_claims_amount DOUBLE, bmi DOUBLE, policy_type STRING, is_high_risk INT"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet; other read errors are raised."""
    try:
        reader = spark.read.format(kind)
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def require_small(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Check that a parameter table has at most ``max_rows`` rows.

    Parameter tables (cohort filters, cost pairs, scenarios, model terms) are
    attached to every data row or broadcast, so their size must be bounded.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is expected to be a small table")
    return df


def read_portfolio_csv(spark: SparkSession, path: str, schema: str | None = PORTFOLIO_SCHEMA) -> DataFrame:
    """Read headed CSV files of portfolio rows; blank and ``NaN`` fields become null.

    With ``schema=None`` the column types are inferred from the data instead
    (an extra pass over the files; fine for exploration, not for production).
    """
    reader = spark.read.option("header", True).option("nanValue", "NaN").option("mode", "PERMISSIVE")
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
    floating = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floating})

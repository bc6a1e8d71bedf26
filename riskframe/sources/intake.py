"""Load raw CSV export lines into typed portfolio rows, quarantining bad lines.

Parsing runs as column expressions on a table of lines (one row per physical
line), so any number of files is parsed in parallel with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.columns import KEY, PORTFOLIO_COLUMNS
from riskframe.sources.tables import read_if_exists

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INT_FIELDS = (KEY, "age", "has_chronic_disease", "is_high_risk")
NUMBER_FIELDS = ("health_score", "past_claims_amount", "bmi")
BINARY_FIELDS = ("has_chronic_disease", "is_high_risk")


def _strip(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _unquote(c: Column) -> Column:
    """Remove one enclosing pair of double quotes."""
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _finite(c: Column) -> Column:
    """A decimal number that converts to a finite double."""
    return c.rlike(DECIMAL) & (F.abs(c.try_cast("double")) < F.lit(float("inf")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: header, empty, valid or invalid (with a reason).

    Adds ``kind``, ``reason`` and the nine typed columns (null unless valid).
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^﻿", ""), "\r$", "")
    parsed = lines.withColumn("_text", text).withColumn(
        "_fields", F.transform(F.split(F.col("_text"), ",", -1), lambda f: _unquote(_strip(f)))
    )
    first = F.lower(_strip(F.split(F.col("_text"), ",", -1)[0]))
    field = {name: F.col("_fields")[i] for i, name in enumerate(PORTFOLIO_COLUMNS)}
    int_type = {KEY: "bigint"}
    checks = [(F.size("_fields") != len(PORTFOLIO_COLUMNS), "field count")]
    for name in INT_FIELDS:
        bad = ~field[name].rlike(INTEGER) | field[name].try_cast(int_type.get(name, "int")).isNull()
        checks.append((bad, f"{name} is not an integer"))
    for name in BINARY_FIELDS:
        checks.append((~field[name].try_cast("int").isin(0, 1), f"{name} is not 0 or 1"))
    for name in NUMBER_FIELDS:
        checks.append((~_finite(field[name]), f"{name} is not a finite number"))
    income = field["annual_income"]
    checks.append(((income != "") & ~_finite(income), "annual_income is not a finite number"))
    checks.append((field["policy_type"] == "", "policy_type is empty"))
    reason = None
    for cond, why in checks:
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    kind = (
        F.when(F.length(_strip(F.col("_text"))) == 0, F.lit("empty"))
        .when(first == F.lit("customer_id"), F.lit("header"))
        .when(reason.isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    valid = kind == "valid"
    typed = {
        KEY: field[KEY].try_cast("bigint"),
        "age": field["age"].try_cast("int"),
        "annual_income": F.when(income == "", F.lit(None)).otherwise(income).try_cast("double"),
        "health_score": field["health_score"].try_cast("double"),
        "has_chronic_disease": field["has_chronic_disease"].try_cast("int"),
        "past_claims_amount": field["past_claims_amount"].try_cast("double"),
        "bmi": field["bmi"].try_cast("double"),
        "policy_type": field["policy_type"],
        "is_high_risk": field["is_high_risk"].try_cast("int"),
    }
    return parsed.select(
        "line_id", "file_name", "line_no", "line", "loaded_at",
        kind.alias("kind"),
        F.when(kind == "invalid", reason).alias("reason"),
        *[F.when(valid, e).alias(n) for n, e in typed.items()],
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with where they came from and why they were rejected."""
    return parsed.where(F.col("kind") == "invalid").select("file_name", "line_no", "line_id", "reason", "line")


def _latest(rows: DataFrame) -> DataFrame:
    latest = Window.partitionBy(KEY).orderBy(F.desc("loaded_at"), F.desc("line_id"))
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= 1)


def latest_valid(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per customer among valid lines: latest load, then highest line id.

    A first-row filter over a window per customer is planned with a partial
    group limit: every task keeps one row per customer before the shuffle,
    so repeated loads of the same customer never gather in one task.
    """
    return _latest(parsed.where(F.col("kind") == "valid")).select(*PORTFOLIO_COLUMNS, *keep)


def ingest(lines: DataFrame) -> DataFrame:
    """Typed portfolio rows from raw lines; see ``parse_lines`` for the rules."""
    return latest_valid(parse_lines(lines))


BAD_LINE = ("file_name", "line_no", "line")


def stored_portfolio(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of a portfolio table written by ``load_into_table``, or None."""
    versions = read_if_exists(spark, table)
    if versions is None:
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table}/version={newest}").withColumn("version", F.lit(newest))


def load_into_table(lines: DataFrame, table: str, quarantine_table: str) -> int:
    """Merge export lines into a portfolio table; return the number of customers added or changed.

    The table keeps one row per customer, that of the latest load. A merge writes a new version
    beside the old one, so readers never see half of it; a load that changes nothing writes none.
    Bad lines are appended to ``quarantine_table``, each once however often its file is loaded.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines).persist()
    try:
        bad = quarantine(parsed).dropDuplicates(BAD_LINE)
        known = read_if_exists(spark, quarantine_table)
        if known is not None:
            bad = bad.join(known.select(*BAD_LINE), list(BAD_LINE), "left_anti").select(*known.columns)
        bad.write.mode("append").parquet(quarantine_table)

        fresh = latest_valid(parsed, "loaded_at", "line_id")
        stored, version = stored_portfolio(spark, table), 0
        merged, changed = fresh, fresh
        if stored is not None:
            version = stored.first()["version"] + 1
            stored = stored.drop("version")
            merged = _latest(stored.unionByName(fresh)).select(*fresh.columns)
            changed = merged.select(*PORTFOLIO_COLUMNS).exceptAll(stored.select(*PORTFOLIO_COLUMNS))
        n = changed.count()
        if n:
            merged.write.parquet(f"{table}/version={version}")
        return n
    finally:
        parsed.unpersist()

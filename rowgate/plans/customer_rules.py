"""Row-level customer validation queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  All of them are narrow: one scan,
filters and projections, no shuffle.  The ``*_SQL`` constants state the same
results as DuckDB SQL over views named after the tables; the tests compare
both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.columns import fill_missing, normalize_category, uppercase
from rowgate.functions.rules import (
    allowed,
    int_range,
    matches,
    present,
    rules_from_table,
)
from rowgate.functions.text import EMAIL_PATTERN, duckdb_blank_chars_sql
from rowgate.operators import validate as V
from rowgate.sources.tables import read_parquet_table

BRONZE_COLUMNS = [
    "record_id", "customer_id", "email", "age", "segment",
    "updated_at", "loaded_at", "load_id", "source_file",
]


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "customers_bronze")


def rule_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of customer_id: false for NULL, empty or blank-only text."""
    df = bronze(spark, data_dir)
    return df.select("record_id", "customer_id", present(df.schema, "customer_id").alias("present"))


def rule_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email shape after trimming blank characters; NULL is invalid."""
    df = bronze(spark, data_dir)
    return df.select("record_id", "email", matches(df.schema, "email", EMAIL_PATTERN).alias("valid"))


def rule_int_range(spark: SparkSession, data_dir: str, lo: int = 18, hi: int = 120) -> DataFrame:
    """Age is a whole number from ``lo`` to ``hi``."""
    df = bronze(spark, data_dir)
    return df.select("record_id", "age", int_range(df.schema, "age", lo, hi).alias("in_range"))


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed upper-case segment is an allowed category."""
    df = bronze(spark, data_dir)
    return df.select("record_id", "segment", allowed(df.schema, "segment").alias("allowed"))


def failure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the failed audited rules per row, in rule order."""
    df = bronze(spark, data_dir)
    return df.select("record_id", V.failure_list(V.rule_checks(df)).alias("failures"))


def failure_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rule names per row joined by ','; '' when clean."""
    df = bronze(spark, data_dir)
    return df.select("record_id", V.failure_string(V.rule_checks(df)).alias("dq_failures"))


def split_good_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean side of the audited split, segment normalised."""
    good, _ = V.split_valid_invalid(bronze(spark, data_dir))
    return good


def split_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject side of the audited split: raw rows plus their reasons."""
    _, bad = V.split_valid_invalid(bronze(spark, data_dir))
    return bad


def pass_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the original job's three-valued ``dq_passed`` flag."""
    return V.add_pass_flag(bronze(spark, data_dir))


def route_by_flag_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the flag-routed job loses (NULL flag) and which terms were NULL."""
    return V.lost_by_flag(bronze(spark, data_dir))


def lenient_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the older lenient filter, upper-cased and tagged."""
    return V.lenient_clean(bronze(spark, data_dir))


def normalize_segment(spark: SparkSession, data_dir: str, fallback: str = "UNKNOWN") -> DataFrame:
    df = bronze(spark, data_dir)
    return df.select(
        "record_id", "segment", normalize_category(F.col("segment"), fallback=fallback).alias("segment_norm")
    )


def uppercase_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bronze(spark, data_dir)
    return df.select("record_id", uppercase(F.col("segment")).alias("segment_upper"))


def fill_missing_segment(spark: SparkSession, data_dir: str, default: str = "MISSING") -> DataFrame:
    df = bronze(spark, data_dir)
    return df.select("record_id", fill_missing(F.col("segment"), default).alias("segment_filled"))


def lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current silver customers tagged with the producing job and layer."""
    return V.lineage_columns(read_parquet_table(spark, data_dir, "customers_silver_prior"))


def quarantine_stamp(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """Quarantined rows re-stamped with one instant for the whole write."""
    hist = read_parquet_table(spark, data_dir, "quarantine_history").drop("quarantined_at", "run_id")
    return V.quarantine_stamp(hist, at)


def rule_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze with the enabled rules of the ``quality_rules`` table."""
    rules = rules_from_table(read_parquet_table(spark, data_dir, "quality_rules"))
    df = bronze(spark, data_dir)
    checks = V.rule_checks(df, rules)
    return df.select(
        "record_id",
        V.failure_list(checks).alias("failures"),
        V.all_pass(checks).alias("passed"),
    )


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on which the audited, flag and lenient profiles disagree."""
    return V.profile_disagreement(bronze(spark, data_dir)).select(
        "record_id", "audited", "flag", "lenient"
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.  _ID_OK .. _SEG_OK are the four audited
# rules; _FLAG is the untrimmed three-valued flag with Java's '$' (one final
# line terminator allowed) and Java's six-character '\s' spelled out for RE2.
# ---------------------------------------------------------------------------

_B = duckdb_blank_chars_sql()
_ID_OK = f"(customer_id IS NOT NULL AND trim(customer_id, {_B}) <> '')"
_EMAIL_OK = f"(email IS NOT NULL AND regexp_matches(trim(email, {_B}), '{EMAIL_PATTERN}'))"
_AGE_OK = "(age IS NOT NULL AND age BETWEEN 18 AND 120)"
_SEG_OK = f"(segment IS NOT NULL AND upper(trim(segment, {_B})) IN ('RETAIL', 'WHOLESALE', 'ONLINE'))"
_ALL_OK = f"({_ID_OK} AND {_EMAIL_OK} AND {_AGE_OK} AND {_SEG_OK})"
_FAIL_ITEMS = (
    f"CASE WHEN NOT {_ID_OK} THEN 'customer_id_null' END, "
    f"CASE WHEN NOT {_EMAIL_OK} THEN 'email_invalid' END, "
    f"CASE WHEN NOT {_AGE_OK} THEN 'age_out_of_range' END, "
    f"CASE WHEN NOT {_SEG_OK} THEN 'segment_unknown' END"
)
_FAILURES_STR = f"concat_ws(',', {_FAIL_ITEMS})"
_FAILURES_LIST = f"list_filter([{_FAIL_ITEMS}], lambda x: x IS NOT NULL)"
_J = r"[^@\x20\x09\x0A\x0B\x0C\x0D]"
_FLAG_EMAIL = f"regexp_matches(email, '^{_J}+@{_J}+\\.[a-zA-Z]{{2,}}(?:\\r\\n|[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}])?$')"
_FLAG = (
    f"(customer_id IS NOT NULL AND {_FLAG_EMAIL} AND age BETWEEN 18 AND 120 "
    "AND upper(segment) IN ('RETAIL', 'WHOLESALE', 'ONLINE'))"
)
_LENIENT = "(customer_id IS NOT NULL AND email IS NOT NULL AND age IS NOT NULL AND age BETWEEN 18 AND 120)"
_BRONZE_COLS = ", ".join(BRONZE_COLUMNS)
_NORM_SEG = f"upper(trim(segment, {_B}))"

RULE_PRESENT_SQL = f"SELECT record_id, customer_id, {_ID_OK} AS present FROM customers_bronze"
RULE_EMAIL_SQL = f"SELECT record_id, email, {_EMAIL_OK} AS valid FROM customers_bronze"
RULE_INT_RANGE_SQL = f"SELECT record_id, age, {_AGE_OK} AS in_range FROM customers_bronze"
RULE_ALLOWED_VALUES_SQL = f"SELECT record_id, segment, {_SEG_OK} AS allowed FROM customers_bronze"
FAILURE_LIST_SQL = f"SELECT record_id, {_FAILURES_LIST} AS failures FROM customers_bronze"
FAILURE_STRING_SQL = f"SELECT record_id, {_FAILURES_STR} AS dq_failures FROM customers_bronze"
SPLIT_GOOD_ROWS_SQL = f"""
SELECT record_id, customer_id, email, age, {_NORM_SEG} AS segment,
       updated_at, loaded_at, load_id, source_file
FROM customers_bronze WHERE {_ALL_OK}"""
SPLIT_QUARANTINE_ROWS_SQL = f"""
SELECT {_BRONZE_COLS}, {_FAILURES_STR} AS dq_failures
FROM customers_bronze WHERE NOT {_ALL_OK}"""
PASS_FLAG_SQL = f"SELECT {_BRONZE_COLS}, {_FLAG} AS dq_passed FROM customers_bronze"
ROUTE_BY_FLAG_LOST_ROWS_SQL = f"""
SELECT {_BRONZE_COLS},
       list_filter([CASE WHEN {_FLAG_EMAIL} IS NULL THEN 'email' END,
                    CASE WHEN (age BETWEEN 18 AND 120) IS NULL THEN 'age' END,
                    CASE WHEN (upper(segment) IN ('RETAIL', 'WHOLESALE', 'ONLINE')) IS NULL THEN 'segment' END],
                   lambda x: x IS NOT NULL) AS null_terms
FROM customers_bronze WHERE {_FLAG} IS NULL"""
LENIENT_CLEAN_SQL = f"""
SELECT record_id, customer_id, email, age, upper(segment) AS segment,
       updated_at, loaded_at, load_id, source_file,
       'legacy_pipeline' AS processed_by, 'silver' AS layer
FROM customers_bronze WHERE {_LENIENT}"""
NORMALIZE_SEGMENT_SQL = f"""
SELECT record_id, segment,
       CASE WHEN {_SEG_OK} THEN {_NORM_SEG} ELSE 'UNKNOWN' END AS segment_norm
FROM customers_bronze"""
UPPERCASE_SEGMENT_SQL = "SELECT record_id, upper(segment) AS segment_upper FROM customers_bronze"
FILL_MISSING_SEGMENT_SQL = "SELECT record_id, coalesce(segment, 'MISSING') AS segment_filled FROM customers_bronze"
LINEAGE_COLUMNS_SQL = """
SELECT customer_id, email, age, segment, updated_at,
       'legacy_pipeline' AS processed_by, 'silver' AS layer
FROM customers_silver_prior"""
RULE_TABLE_VALIDATION_SQL = f"""
SELECT record_id, {_FAILURES_LIST} AS failures, {_ALL_OK} AS passed FROM customers_bronze"""
PROFILE_DISAGREEMENT_SQL = f"""
SELECT * FROM (
  SELECT record_id,
         CASE WHEN {_ALL_OK} THEN 'silver' ELSE 'quarantine' END AS audited,
         CASE WHEN {_FLAG} THEN 'silver' WHEN NOT {_FLAG} THEN 'quarantine' ELSE 'lost' END AS flag,
         CASE WHEN {_LENIENT} THEN 'kept' ELSE 'dropped' END AS lenient
  FROM customers_bronze)
WHERE NOT ((audited = 'silver' AND flag = 'silver' AND lenient = 'kept')
        OR (audited = 'quarantine' AND flag = 'quarantine' AND lenient = 'dropped'))"""

# Shared fragments for the report and job SQL of other modules.
AUDITED_OK_SQL = _ALL_OK
FAILURES_STRING_SQL_EXPR = _FAILURES_STR
FAILURES_LIST_SQL_EXPR = _FAILURES_LIST
NORMALIZED_SEGMENT_SQL_EXPR = _NORM_SEG
FLAG_SQL_EXPR = _FLAG
LENIENT_SQL_EXPR = _LENIENT
ID_OK_SQL_EXPR = _ID_OK
EMAIL_OK_SQL_EXPR = _EMAIL_OK
BLANKS_SQL_EXPR = _B

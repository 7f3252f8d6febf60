"""Data-quality reports over raw customers, quarantine history and load commits.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Reports aggregate with partial aggregation before any shuffle and pick one
row per key with struct ``max``/``min`` aggregates, so a placeholder key that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.rules import matches, present
from rowgate.functions.text import blank_trim
from rowgate.operators import profiling as P
from rowgate.operators import records as R
from rowgate.operators import validate as V
from rowgate.plans.customer_rules import (
    AUDITED_OK_SQL,
    BLANKS_SQL_EXPR,
    EMAIL_OK_SQL_EXPR,
    FAILURES_STRING_SQL_EXPR,
    ID_OK_SQL_EXPR,
    NORMALIZED_SEGMENT_SQL_EXPR,
    bronze,
)
from rowgate.sources.tables import read_parquet_table

PROJECT_TABLES = (
    "customers_bronze", "customer_csv_lines", "source_files", "quarantine_history",
    "customers_silver_prior", "load_commits", "quality_rules", "audit_rules",
)


def failure_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per load and audited rule, with the load's total and rate."""
    return P.failure_counts_by_group(bronze(spark, data_dir), "load_id")


def failure_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of failed rules (as the joined reason string)."""
    return P.failure_combination_counts(bronze(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and distinct customer ids per normalised segment."""
    good, _ = V.split_valid_invalid(bronze(spark, data_dir))
    return P.category_distribution(good, "segment", "customer_id")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw customer rows, counted on the executors."""
    return P.row_count(bronze(spark, data_dir))


def size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and size class of each project table."""
    return P.size_classes({t: read_parquet_table(spark, data_dir, t) for t in PROJECT_TABLES})


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blank strings and distinct values of every raw column."""
    return P.column_null_profile(bronze(spark, data_dir))


def approx_distinct_customers_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer ids per delivery batch (HyperLogLog++, 2% error)."""
    return P.approx_distinct_by_group(bronze(spark, data_dir), "load_id", "customer_id")


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles and 99th percentile of raw rows."""
    return P.approx_quantiles(bronze(spark, data_dir), "age")


def hot_customer_ids(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer ids holding the most raw rows and their share."""
    return R.hot_keys(bronze(spark, data_dir), "customer_id", k)


def late_arrivals(spark: SparkSession, data_dir: str, lag_seconds: int = 24 * 3600) -> DataFrame:
    """Distinct records that arrived more than ``lag_seconds`` after their source change."""
    return R.late_arrivals(bronze(spark, data_dir), lag_seconds)


def bronze_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return R.exact_duplicates(bronze(spark, data_dir), ("record_id", "load_id"))


def latest_record_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent raw row per customer id."""
    return R.latest_per_key(bronze(spark, data_dir), "customer_id")


def shared_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid emails used by two or more distinct (trimmed) customer ids."""
    df = bronze(spark, data_dir)
    ok = matches(df.schema, "email") & present(df.schema, "customer_id")
    considered = df.where(ok).select(
        R.normalized_email("email").alias("email_norm"),
        blank_trim(F.col("customer_id")).alias("id"),
    )
    out = R.shared_values(considered, "email_norm", "id", 2)
    return out.select(
        "email_norm",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def load_failure_rate_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per load: rejection rate and its z-score over all loads; |z| > 3 is an outlier."""
    df = bronze(spark, data_dir)
    ok = V.all_pass(V.rule_checks(df))
    per_load = df.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~ok).cast("bigint").alias("failed"),
    ).withColumn("rate", (F.col("failed") / F.col("rows")).cast("double"))
    per_load = per_load.cache()
    return P.rate_outliers(per_load, "rate", threshold)


def quarantine_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quarantined record: its first quarantine, and how often it was quarantined."""
    return R.first_quarantine_per_record(read_parquet_table(spark, data_dir, "quarantine_history"))


def quarantine_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per day and failure name (NULL reasons as 'unrecorded')."""
    return R.reasons_by_day(read_parquet_table(spark, data_dir, "quarantine_history"))


def rule_failure_drift(
    spark: SparkSession,
    data_dir: str,
    trailing: int = 10,
    min_history: int = 5,
    min_spread: float = 0.01,
    threshold: float = 3.0,
) -> DataFrame:
    """Per load and audited rule: the failure rate against the trailing loads before it.

    Loads are ordered by their first arrival (``min(loaded_at)``), ties by
    load id.  A rule whose failure rate in one load rises more than
    ``threshold`` spreads above the mean of the previous ``trailing`` loads
    is flagged, which catches a source that suddenly starts sending, say,
    malformed emails.  The counts per load come from one aggregation over
    bronze; only those small rows reach the window.
    """
    per_load = P.failure_counts_by_group(
        bronze(spark, data_dir), "load_id", extra_aggs=[F.min("loaded_at").alias("load_started_at")]
    )
    return P.rate_drift(
        per_load, "failure_name", ["load_started_at", "load_id"],
        trailing=trailing, min_history=min_history, min_spread=min_spread, threshold=threshold,
    )


def quarantine_release_trend(spark: SparkSession, data_dir: str, unrecorded: str = "unrecorded") -> DataFrame:
    """Quarantined records that today's audited rules would release, per quarantine day and former failure.

    Each record counts once, at its first quarantine.  A record stored with
    several failure names counts under each; NULL reasons (early runs stored
    none) count as ``unrecorded``.  This shows which rule changes free which
    part of the quarantine before the release job runs.
    """
    first = R.first_quarantine_per_record(read_parquet_table(spark, data_dir, "quarantine_history"))
    ok = V.all_pass(V.rule_checks(first))
    per_reason = first.groupBy(F.to_date("quarantined_at").alias("day"), F.col("dq_failures")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("r")
    )
    names = F.coalesce(F.split(F.col("dq_failures"), ","), F.array(F.lit(unrecorded)))
    exploded = per_reason.select("day", F.explode(names).alias("former_failure"), "n", "r")
    summed = exploded.groupBy("day", "former_failure").agg(
        F.sum("n").cast("bigint").alias("records"), F.sum("r").cast("bigint").alias("released")
    )
    return summed.withColumn("kept", (F.col("records") - F.col("released")).cast("bigint"))


def stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose last run stopped between writes ('stopped') or never ran ('new')."""
    per_load = bronze(spark, data_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
    commits = read_parquet_table(spark, data_dir, "load_commits").groupBy("load_id").agg(
        F.max(F.col("stage") == "silver").alias("has_silver"),
        F.max(F.col("stage") == "quarantine").alias("has_quarantine"),
        F.countDistinct("run_id").alias("runs"),
    )
    joined = per_load.join(commits, "load_id", "left")
    has_s = F.coalesce(F.col("has_silver"), F.lit(False))
    has_q = F.coalesce(F.col("has_quarantine"), F.lit(False))
    state = F.when(has_q, "done").when(has_s, "stopped").otherwise("new")
    return joined.select(
        "load_id",
        state.alias("state"),
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
    ).where(F.col("state") != "done")


FAILURE_COUNTS_BY_RULE_SQL = f"""
WITH f AS (SELECT load_id, {FAILURES_STRING_SQL_EXPR} AS r FROM customers_bronze),
names(failure_name) AS (VALUES ('customer_id_null'), ('email_invalid'), ('age_out_of_range'), ('segment_unknown')),
loads AS (SELECT load_id, count(*) AS total_rows FROM f GROUP BY load_id)
SELECT l.load_id, n.failure_name,
       (SELECT count(*) FROM f WHERE f.load_id = l.load_id
          AND list_contains(string_split(f.r, ','), n.failure_name))::BIGINT AS rows,
       l.total_rows::BIGINT AS total_rows,
       (SELECT count(*) FROM f WHERE f.load_id = l.load_id
          AND list_contains(string_split(f.r, ','), n.failure_name)) / l.total_rows::DOUBLE AS failure_rate
FROM loads l, names n"""

FAILURE_COMBINATION_COUNTS_SQL = f"""
SELECT {FAILURES_STRING_SQL_EXPR} AS dq_failures, count(*)::BIGINT AS rows
FROM customers_bronze GROUP BY 1"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT {NORMALIZED_SEGMENT_SQL_EXPR} AS segment, count(*)::BIGINT AS rows,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM customers_bronze WHERE {AUDITED_OK_SQL} GROUP BY 1"""

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM customers_bronze"

SIZE_CLASS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, n::BIGINT AS rows,
  CASE WHEN n = 0 THEN 'EMPTY' WHEN n <= 100 THEN 'SMALL' WHEN n <= 1000 THEN 'MEDIUM'
       WHEN n <= 10000 THEN 'LARGE' ELSE 'HUGE' END AS size_class
FROM (SELECT count(*) AS n FROM {t})"""
    for t in PROJECT_TABLES
)

_NULL_PROFILE_ROWS = [
    ("record_id", False), ("customer_id", True), ("email", True), ("age", False), ("segment", True),
    ("updated_at", False), ("loaded_at", False), ("load_id", False), ("source_file", True),
]
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS nulls,
  {f"count_if({c} IS NOT NULL AND trim({c}, {BLANKS_SQL_EXPR}) = '')" if is_text else "0"}::BIGINT AS blanks,
  count(DISTINCT {c})::BIGINT AS distinct_values FROM customers_bronze"""
    for c, is_text in _NULL_PROFILE_ROWS
)

HOT_CUSTOMER_IDS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, customer_id COLLATE "C" ASC)::INTEGER AS rank,
         customer_id, rows,
         rows / (SELECT count(*) FROM customers_bronze)::DOUBLE AS share
  FROM (SELECT customer_id, count(*)::BIGINT AS rows FROM customers_bronze
        WHERE customer_id IS NOT NULL GROUP BY customer_id))
WHERE rank <= 10"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT record_id, customer_id, updated_at, loaded_at,
       floor((epoch_us(loaded_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS lag_seconds
FROM customers_bronze
WHERE updated_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(updated_at) > 86400000000"""

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT record_id, load_id, copies FROM (
  SELECT record_id, customer_id, email, age, segment, updated_at, loaded_at, load_id, source_file,
         count(*)::BIGINT AS copies
  FROM customers_bronze
  GROUP BY record_id, customer_id, email, age, segment, updated_at, loaded_at, load_id, source_file)
WHERE copies >= 2"""

LATEST_RECORD_PER_CUSTOMER_SQL = """
SELECT record_id, customer_id, email, age, segment, updated_at, loaded_at, load_id, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, record_id DESC) AS rn
      FROM customers_bronze WHERE customer_id IS NOT NULL)
WHERE rn = 1"""

SHARED_EMAIL_CUSTOMERS_SQL = f"""
SELECT email_norm, count(DISTINCT id)::BIGINT AS customers, count(*)::BIGINT AS rows
FROM (SELECT lower(trim(email, {BLANKS_SQL_EXPR})) AS email_norm,
             trim(customer_id, {BLANKS_SQL_EXPR}) AS id
      FROM customers_bronze WHERE {EMAIL_OK_SQL_EXPR} AND {ID_OK_SQL_EXPR})
GROUP BY email_norm HAVING count(DISTINCT id) >= 2"""

LOAD_FAILURE_RATE_OUTLIERS_SQL = f"""
WITH per AS (
  SELECT load_id, count(*)::BIGINT AS rows, count_if(NOT {AUDITED_OK_SQL})::BIGINT AS failed,
         count_if(NOT {AUDITED_OK_SQL}) / count(*)::DOUBLE AS rate
  FROM customers_bronze GROUP BY load_id),
st AS (SELECT avg(rate) AS m, stddev_pop(rate) AS s FROM per)
SELECT load_id, rows, failed, rate,
       CASE WHEN s = 0 THEN NULL ELSE (rate - m) / s END AS z,
       coalesce(CASE WHEN s = 0 THEN NULL ELSE abs((rate - m) / s) > 3 END, false) AS outlier
FROM per, st"""

QUARANTINE_HISTORY_DEDUP_SQL = """
SELECT record_id, customer_id, email, age, segment, updated_at, loaded_at, load_id, source_file,
       dq_failures, quarantined_at, run_id, times
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY quarantined_at, run_id) AS rn,
             count(*) OVER (PARTITION BY record_id)::BIGINT AS times
      FROM quarantine_history)
WHERE rn = 1"""

QUARANTINE_DAILY_TREND_SQL = """
SELECT day, failure_name, count(*)::BIGINT AS rows FROM (
  SELECT CAST(quarantined_at AS DATE) AS day,
         unnest(coalesce(string_split(dq_failures, ','), ['unrecorded'])) AS failure_name
  FROM quarantine_history)
GROUP BY day, failure_name"""

STOPPED_LOADS_SQL = """
WITH b AS (SELECT load_id, count(*)::BIGINT AS rows FROM customers_bronze GROUP BY load_id),
c AS (SELECT load_id, bool_or(stage = 'silver') AS s, bool_or(stage = 'quarantine') AS q,
             count(DISTINCT run_id) AS runs FROM load_commits GROUP BY load_id)
SELECT b.load_id, CASE WHEN coalesce(c.s, false) THEN 'stopped' ELSE 'new' END AS state,
       b.rows, coalesce(c.runs, 0)::BIGINT AS runs
FROM b LEFT JOIN c ON b.load_id = c.load_id
WHERE NOT coalesce(c.q, false)"""

RULE_FAILURE_DRIFT_SQL = f"""
WITH f AS (SELECT load_id, loaded_at, {FAILURES_STRING_SQL_EXPR} AS r FROM customers_bronze),
names(failure_name) AS (VALUES ('customer_id_null'), ('email_invalid'), ('age_out_of_range'), ('segment_unknown')),
loads AS (SELECT load_id, min(loaded_at) AS load_started_at, count(*) AS total_rows FROM f GROUP BY load_id),
per AS (
  SELECT l.load_id, l.load_started_at, n.failure_name,
         (SELECT count(*) FROM f WHERE f.load_id = l.load_id
            AND list_contains(string_split(f.r, ','), n.failure_name))::BIGINT AS rows,
         l.total_rows::BIGINT AS total_rows
  FROM loads l, names n),
rated AS (SELECT *, rows / total_rows::DOUBLE AS failure_rate FROM per),
trail AS (
  SELECT *,
    count(failure_rate) OVER w::BIGINT AS trailing_loads,
    avg(failure_rate) OVER w AS trailing_mean,
    stddev_pop(failure_rate) OVER w AS trailing_stddev
  FROM rated
  WINDOW w AS (PARTITION BY failure_name ORDER BY load_started_at, load_id
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT load_id, load_started_at, failure_name, rows, total_rows, failure_rate,
       trailing_loads, trailing_mean, trailing_stddev,
       CASE WHEN trailing_loads >= 5
            THEN (failure_rate - trailing_mean) / greatest(trailing_stddev, 0.01) END AS z,
       coalesce(CASE WHEN trailing_loads >= 5
                     THEN (failure_rate - trailing_mean) / greatest(trailing_stddev, 0.01) > 3 END, false) AS drift
FROM trail"""

QUARANTINE_RELEASE_TREND_SQL = f"""
WITH d AS ({QUARANTINE_HISTORY_DEDUP_SQL}),
x AS (SELECT CAST(quarantined_at AS DATE) AS day,
             unnest(coalesce(string_split(dq_failures, ','), ['unrecorded'])) AS former_failure,
             CASE WHEN {AUDITED_OK_SQL} THEN 1 ELSE 0 END AS released
      FROM d)
SELECT day, former_failure, count(*)::BIGINT AS records, sum(released)::BIGINT AS released,
       (count(*) - sum(released))::BIGINT AS kept
FROM x GROUP BY day, former_failure"""

"""Batch jobs that validate raw customers and write the silver and quarantine tables.

Job functions take DataFrames and a :class:`Namespace` and perform real
writes.  The ``(spark, data_dir)`` functions at the end of each section run a
job into a fresh namespace over the Parquet tables of ``data_dir`` and read
the written tables back, so what they return is what the tables hold.

Write order matters because two writes are never atomic together: the
repeatable overwrite of silver comes first and the append to quarantine last.
Rerunning a finished audited run therefore only duplicates quarantine rows;
the per-load variants below avoid even that by replacing partitions.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.columns import normalize_category, uppercase
from rowgate.functions.rules import CUSTOMER_RULES, Condition, Rule
from rowgate.operators import records as R
from rowgate.operators import validate as V
from rowgate.operators.joins import broadcast_if_small
from rowgate.plans.customer_rules import (
    AUDITED_OK_SQL,
    BRONZE_COLUMNS,
    FAILURES_STRING_SQL_EXPR,
    NORMALIZED_SEGMENT_SQL_EXPR,
    bronze,
)
from rowgate.sinks.tables import append_table, backup_table, overwrite_table, replace_partitions, replace_table
from rowgate.sources.tables import Namespace, read_parquet_table, read_table
from rowgate.workspace import cut_lineage, run_namespace

SILVER = "customers_silver"
QUARANTINE = "customers_quarantine"
BRONZE = "customers_bronze"
COMMITS = "load_commits"

OUTCOME_COLUMNS = ["layer", *BRONZE_COLUMNS, "dq_failures", "quarantined_at"]


def _stamp(at: datetime | None) -> Column:
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def _new_run_id() -> int:
    return int(time.time() * 1000)


@dataclass(frozen=True)
class JobResult:
    silver: str
    quarantine: str | None = None
    run_id: int | None = None


# --------------------------------------------------------------------------
# Audited job: four rules, reasons kept, every row on exactly one side.
# --------------------------------------------------------------------------


def run_audited_job(
    spark: SparkSession,
    raw: DataFrame,
    ns: Namespace,
    quarantined_at: datetime | None = None,
    run_id: int | None = None,
    rules: Sequence[Rule | Condition] = CUSTOMER_RULES,
) -> JobResult:
    """Overwrite silver with clean rows, then append stamped rejects with reasons.

    Both writes scan the input independently with their own pushed-down
    filters; neither needs a shuffle.
    """
    ns.create(spark)
    run_id = run_id if run_id is not None else _new_run_id()
    good, bad = V.split_valid_invalid(raw, rules)
    overwrite_table(good, ns.table(SILVER))
    stamped = bad.withColumns({"quarantined_at": _stamp(quarantined_at), "run_id": F.lit(run_id).cast("bigint")})
    append_table(stamped, ns.table(QUARANTINE))
    return JobResult(ns.table(SILVER), ns.table(QUARANTINE), run_id)


def read_outcome(spark: SparkSession, result: JobResult, run_id: int | None = None) -> DataFrame:
    """Silver and quarantine rows read back as one table with a ``layer`` column."""
    silver = spark.read.table(result.silver).select(
        F.lit("silver").alias("layer"),
        *BRONZE_COLUMNS,
        F.lit(None).cast("string").alias("dq_failures"),
        F.lit(None).cast("timestamp").alias("quarantined_at"),
    )
    q = spark.read.table(result.quarantine)
    if run_id is not None:
        q = q.where(F.col("run_id") == run_id)
    quarantine = q.select(F.lit("quarantine").alias("layer"), *BRONZE_COLUMNS, "dq_failures", "quarantined_at")
    return silver.unionByName(quarantine)


def audited_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited job over bronze and return what silver and quarantine hold."""
    result = run_audited_job(spark, bronze(spark, data_dir), run_namespace("audited").create(spark))
    return read_outcome(spark, result)


# --------------------------------------------------------------------------
# Flag job: the original untrimmed three-valued check.
# --------------------------------------------------------------------------


def run_flag_job(
    spark: SparkSession, raw: DataFrame, ns: Namespace, quarantined_at: datetime | None = None, on_unknown: str = "drop"
) -> JobResult:
    """Overwrite silver with flag-true rows (segment upper-cased), then append flag-false rows.

    Rows whose flag is NULL are written nowhere, as in the original job, unless
    ``on_unknown`` is ``"quarantine"``.
    """
    ns.create(spark)
    silver, rejected = V.route_by_flag(V.add_pass_flag(raw), on_unknown=on_unknown)
    overwrite_table(silver.withColumn("segment", uppercase(F.col("segment"))), ns.table(SILVER))
    append_table(rejected.withColumn("quarantined_at", _stamp(quarantined_at)), ns.table(QUARANTINE))
    return JobResult(ns.table(SILVER), ns.table(QUARANTINE))


def flag_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flag job over bronze and return what silver and quarantine hold."""
    result = run_flag_job(spark, bronze(spark, data_dir), run_namespace("flag").create(spark))
    silver = spark.read.table(result.silver).select(
        F.lit("silver").alias("layer"), *BRONZE_COLUMNS, F.lit(None).cast("timestamp").alias("quarantined_at")
    )
    quarantine = spark.read.table(result.quarantine).select(
        F.lit("quarantine").alias("layer"), *BRONZE_COLUMNS, "quarantined_at"
    )
    return silver.unionByName(quarantine)


# --------------------------------------------------------------------------
# Lenient job: filter, upper-case, lineage tags, silver plus backup twin.
# --------------------------------------------------------------------------


def run_lenient_job(spark: SparkSession, raw: DataFrame, ns: Namespace) -> int:
    """Write lenient silver and its ``_bkp`` twin; return the number of rows read.

    The input count is observed during the silver write instead of a separate
    action over the input.  Failed writes raise.
    """
    ns.create(spark)
    obs = Observation("lenient_input")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"))
    backup_table(spark, V.lenient_clean(observed), ns.table(SILVER))
    return int(obs.get["rows"])


def lenient_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient job over bronze and report the input row count."""
    n = run_lenient_job(spark, bronze(spark, data_dir), run_namespace("lenient").create(spark))
    return spark.createDataFrame([(n,)], "input_rows bigint")


# --------------------------------------------------------------------------
# Seeding, namespaces and plain sinks.
# --------------------------------------------------------------------------

SEED_COLUMNS = ["customer_id", "email", "age", "segment"]
SEED_SCHEMA = "customer_id string, email string, age int, segment string"


def seed_bronze(spark: SparkSession, rows: DataFrame | list, ns: Namespace) -> int:
    """Replace the bronze table with ``rows`` under the four-column schema; return the count."""
    ns.create(spark)
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, SEED_SCHEMA)
    typed = df.select(
        F.col("customer_id").cast("string"), F.col("email").cast("string"),
        F.col("age").cast("int"), F.col("segment").cast("string"),
    )
    obs = Observation("seeded")
    overwrite_table(typed.observe(obs, F.count(F.lit(1)).alias("rows")), ns.table(BRONZE))
    return int(obs.get["rows"])


def seed_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a fresh bronze table from the raw customer columns and report the row count."""
    n = seed_bronze(spark, bronze(spark, data_dir).select(*SEED_COLUMNS), run_namespace("seed"))
    return spark.createDataFrame([(n,)], "seeded_rows bigint")


def register_external(spark: SparkSession, ns: Namespace, table: str, path: str) -> str:
    """Register Parquet data at ``path`` as an external table of ``ns`` and return its name."""
    ns.create(spark)
    name = ns.table(table)
    spark.catalog.createTable(name.replace("`", ""), path=path, source="parquet")
    return name


def bronze_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze through its namespace-qualified catalog name."""
    ns = run_namespace("scan")
    name = register_external(spark, ns, BRONZE, f"{data_dir.rstrip('/')}/customers_bronze.parquet")
    return read_table(spark, name, "2025-01-01", False, 3)


def namespace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed bronze into two environments and list each environment's tables and rows.

    Every name is qualified with its own namespace, so the environments never
    share a table even though the table names are equal.
    """
    base = run_namespace("env")
    raw = bronze(spark, data_dir).select(*SEED_COLUMNS)
    parts = []
    for env in ("dev", "prod"):
        ns = Namespace(base.catalog, f"{base.schema}_{env}")
        seed_bronze(spark, raw, ns)
        parts.append(
            spark.read.table(ns.table(BRONZE)).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(env).alias("environment"),
                F.lit(ns.schema).alias("namespace"),
                F.lit(BRONZE).alias("table_name"),
                F.lit(ns.table(BRONZE)).alias("qualified_name"),
                F.col("rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with bronze twice and read it back (same rows as bronze)."""
    ns = run_namespace("overwrite").create(spark)
    target = ns.table("target")
    overwrite_table(spark.range(3).withColumnRenamed("id", "record_id"), target)
    raw = bronze(spark, data_dir)
    overwrite_table(raw, target)
    overwrite_table(raw, target)
    return spark.read.table(target)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append quarantine history to a new table twice and read it back (every row twice)."""
    ns = run_namespace("append").create(spark)
    target = ns.table("quarantine_log")
    hist = read_parquet_table(spark, data_dir, "quarantine_history")
    append_table(hist, target)
    append_table(hist, target)
    return spark.read.table(target)


def backup_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current silver to a primary table and its backup twin; read both back."""
    ns = run_namespace("backup").create(spark)
    primary = ns.table(SILVER)
    twin = backup_table(spark, read_parquet_table(spark, data_dir, "customers_silver_prior"), primary)
    return spark.read.table(primary).select(F.lit("primary").alias("copy"), "*").unionByName(
        spark.read.table(twin).select(F.lit("backup").alias("copy"), "*")
    )


# --------------------------------------------------------------------------
# Layer report.
# --------------------------------------------------------------------------


def layer_counts_of(spark: SparkSession, result: JobResult) -> DataFrame:
    """Rows per layer, counted from the written tables."""
    return (
        spark.read.table(result.silver).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver").alias("layer"), "rows")
        .unionByName(
            spark.read.table(result.quarantine).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("quarantine").alias("layer"), "rows")
        )
        .select("layer", F.col("rows").cast("bigint"))
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited job on top of the quarantine history, then count each layer."""
    ns = run_namespace("layers").create(spark)
    hist = read_parquet_table(spark, data_dir, "quarantine_history")
    existing = hist.select(
        *BRONZE_COLUMNS, "dq_failures", F.col("quarantined_at").cast("timestamp"), "run_id"
    )
    overwrite_table(existing, ns.table(QUARANTINE))
    result = run_audited_job(spark, bronze(spark, data_dir), ns)
    return layer_counts_of(spark, result)


# --------------------------------------------------------------------------
# Per-load idempotent writes and restartable runs.
# --------------------------------------------------------------------------


def write_quarantine_by_load(
    spark: SparkSession, raw: DataFrame, ns: Namespace, quarantined_at: datetime | None = None
) -> str:
    """Write the audited rejects partitioned by load, replacing only the loads present in ``raw``."""
    ns.create(spark)
    _, bad = V.split_valid_invalid(raw)
    name = ns.table(QUARANTINE)
    replace_partitions(spark, bad.withColumn("quarantined_at", _stamp(quarantined_at)), name, ["load_id"],
                       covered=raw.select("load_id"))
    return name


def idempotent_quarantine_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every load, then rerun the latest load: its rows are replaced, not doubled."""
    ns = run_namespace("byload")
    raw = bronze(spark, data_dir)
    name = write_quarantine_by_load(spark, raw, ns)
    latest = raw.agg(F.max("load_id").alias("m")).first()["m"]
    write_quarantine_by_load(spark, raw.where(F.col("load_id") == latest), ns)
    return spark.read.table(name).select(*BRONZE_COLUMNS, "dq_failures", "quarantined_at")


def pending_loads(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Ids of loads present in ``raw`` whose quarantine stage is not committed yet."""
    done = commits.where(F.col("stage") == "quarantine").select("load_id").distinct()
    loads = raw.select("load_id").distinct()
    return loads.join(broadcast_if_small(done), "load_id", "left_anti")


def run_incremental_job(
    spark: SparkSession,
    raw: DataFrame,
    ns: Namespace,
    run_id: int | None = None,
    quarantined_at: datetime | None = None,
) -> DataFrame:
    """Validate only loads without a quarantine commit and commit each stage per load.

    Silver and quarantine tables are partitioned by load; a reprocessed load
    replaces its partitions, so a restarted run neither loses nor repeats
    rows.  Silver partitions and their commits are written before the
    quarantine partitions and theirs.  Returns the ids of processed loads.
    """
    ns.create(spark)
    run_id = run_id if run_id is not None else _new_run_id()
    commits_name = ns.table(COMMITS)
    # The load list is fixed once, before any commit is written.
    loads = cut_lineage(pending_loads(raw, spark.read.table(commits_name)))
    if loads.isEmpty():
        return loads
    todo = raw.join(broadcast_if_small(loads), "load_id", "left_semi").select(*raw.columns)
    good, bad = V.split_valid_invalid(todo)

    def commit(stage: str) -> None:
        append_table(
            loads.select(
                "load_id", F.lit(stage).alias("stage"), F.lit(run_id).cast("bigint").alias("run_id"),
                F.localtimestamp().alias("committed_at"),
            ),
            commits_name,
        )

    replace_partitions(spark, good, ns.table(SILVER), ["load_id"], covered=loads)
    commit("silver")
    stamped = bad.withColumn("quarantined_at", _stamp(quarantined_at))
    replace_partitions(spark, stamped, ns.table(QUARANTINE), ["load_id"], covered=loads)
    commit("quarantine")
    return loads


def incremental_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the commit log: process only loads not yet quarantined, return their rows."""
    ns = run_namespace("incremental").create(spark)
    overwrite_table(read_parquet_table(spark, data_dir, "load_commits"), ns.table(COMMITS))
    loads = run_incremental_job(spark, bronze(spark, data_dir), ns)
    if loads.isEmpty():
        return spark.createDataFrame([], ", ".join([
            "layer string", "record_id bigint", "customer_id string", "email string", "age int",
            "segment string", "updated_at timestamp_ntz", "loaded_at timestamp_ntz", "load_id bigint",
            "source_file string", "dq_failures string", "quarantined_at timestamp",
        ]))
    return read_outcome(spark, JobResult(ns.table(SILVER), ns.table(QUARANTINE)))


# --------------------------------------------------------------------------
# Keyed silver upsert.
# --------------------------------------------------------------------------

UPSERT_COLUMNS = ["customer_id", "email", "age", "segment", "updated_at", "source", "record_id"]


def upsert_candidates(raw: DataFrame) -> DataFrame:
    """Clean bronze rows with a change time, shaped like keyed silver rows."""
    good, _ = V.split_valid_invalid(raw)
    return good.where(F.col("updated_at").isNotNull()).select(
        "customer_id", "email", "age", "segment", "updated_at",
        F.lit("bronze").alias("source"), F.col("record_id").cast("bigint"),
    )


def merge_latest(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per customer_id, the row with the greatest updated_at; ties prefer bronze, then larger record_id.

    A struct ``max`` per key is a partial aggregation, so a key with very many
    candidate rows is reduced on the map side.
    """
    both = current.select(*UPSERT_COLUMNS).unionByName(candidates.select(*UPSERT_COLUMNS))
    ranked = both.withColumn("_bronze", (F.col("source") == "bronze").cast("int"))
    picked = R.pick_per_key(
        ranked, "customer_id", ["updated_at", "_bronze", "record_id"], largest=True
    )
    return picked.select(*UPSERT_COLUMNS)


def run_silver_upsert(spark: SparkSession, raw: DataFrame, ns: Namespace) -> str:
    """Update or insert clean bronze rows into the keyed silver table.

    Readers see the old table until the merged one is complete.  Rerunning with
    the same input leaves the rows unchanged.
    """
    name = ns.table(SILVER)
    replace_table(merge_latest(spark.read.table(name), upsert_candidates(raw)), name)
    return name


def init_keyed_silver(spark: SparkSession, prior: DataFrame, ns: Namespace) -> str:
    ns.create(spark)
    name = ns.table(SILVER)
    overwrite_table(
        prior.select(
            "customer_id", "email", "age", "segment", "updated_at",
            F.lit("prior").alias("source"), F.lit(None).cast("bigint").alias("record_id"),
        ),
        name,
    )
    return name


def silver_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this year's clean bronze into the prior silver table and return the result."""
    ns = run_namespace("upsert")
    init_keyed_silver(spark, read_parquet_table(spark, data_dir, "customers_silver_prior"), ns)
    name = run_silver_upsert(spark, bronze(spark, data_dir), ns)
    return spark.read.table(name)


def change_counts(merged: DataFrame, prior: DataFrame) -> DataFrame:
    """Customers inserted, updated or unchanged by an upsert."""
    p = prior.select(
        "customer_id",
        *[F.col(c).alias(f"p_{c}") for c in ("email", "age", "segment", "updated_at")],
        F.lit(True).alias("_in_prior"),
    )
    j = merged.join(p, "customer_id", "left")
    differs = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in ("email", "age", "segment", "updated_at")],
    )
    change = (
        F.when(F.col("_in_prior").isNull(), "inserted")
        .when((F.col("source") == "bronze") & differs, "updated")
        .otherwise("unchanged")
    )
    return j.groupBy(change.alias("change")).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what the silver upsert inserted, updated or left unchanged."""
    prior = read_parquet_table(spark, data_dir, "customers_silver_prior")
    ns = run_namespace("upsertdiff")
    init_keyed_silver(spark, prior, ns)
    merged = spark.read.table(run_silver_upsert(spark, bronze(spark, data_dir), ns))
    return change_counts(merged, prior)


# --------------------------------------------------------------------------
# Re-validating the quarantine.
# --------------------------------------------------------------------------


def reprocess_status(dedup: DataFrame) -> DataFrame:
    """Re-apply the audited rules to deduplicated quarantine rows."""
    checks = V.rule_checks(dedup)
    ok = V.all_pass(checks)
    return dedup.withColumns(
        {
            "status": F.when(ok, "release").otherwise("keep"),
            "dq_failures_now": V.failure_string(checks),
            "dq_failures_before": F.col("dq_failures"),
            "segment_now": F.when(ok, normalize_category(F.col("segment"))).otherwise(F.col("segment")),
        }
    )


def run_quarantine_reprocess(spark: SparkSession, ns: Namespace) -> DataFrame:
    """Release quarantined records that pass today's rules.

    Released rows are appended to silver, then the quarantine table is
    replaced by one without them.  A run that stopped in between can be repeated:
    records that silver already holds aren't appended again.  Returns the status
    of every record considered, checkpointed so it reflects this run.
    """
    qname, sname = ns.table(QUARANTINE), ns.table(SILVER)
    status = cut_lineage(reprocess_status(R.first_quarantine_per_record(spark.read.table(qname))))
    released = status.where(F.col("status") == "release")
    new = released.select(*[F.col("segment_now").alias(c) if c == "segment" else F.col(c) for c in BRONZE_COLUMNS])
    if spark.catalog.tableExists(sname):
        new = cut_lineage(new.join(spark.read.table(sname).select("record_id"), "record_id", "left_anti").select(*BRONZE_COLUMNS))
    append_table(new, sname)
    replace_table(spark.read.table(qname).join(released.select("record_id"), "record_id", "left_anti").select(
        *spark.read.table(qname).columns), qname)
    return status


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-validate the quarantine history and report which records are released."""
    ns = run_namespace("reprocess").create(spark)
    overwrite_table(read_parquet_table(spark, data_dir, "quarantine_history"), ns.table(QUARANTINE))
    status = run_quarantine_reprocess(spark, ns)
    return status.select("record_id", "status", "dq_failures_now", "dq_failures_before", "segment_now")



# --------------------------------------------------------------------------
# The deterministic results above in DuckDB SQL, for tests.
# --------------------------------------------------------------------------

_BRONZE_COLS = ", ".join(BRONZE_COLUMNS)

LENIENT_INPUT_ROWS_SQL = "SELECT count(*)::BIGINT AS input_rows FROM customers_bronze"
SEEDED_ROWS_SQL = "SELECT count(*)::BIGINT AS seeded_rows FROM customers_bronze"
BRONZE_TABLE_SCAN_SQL = f"SELECT {_BRONZE_COLS} FROM customers_bronze"
OVERWRITE_TWICE_SQL = f"SELECT {_BRONZE_COLS} FROM customers_bronze"
APPEND_TWICE_SQL = "SELECT * FROM quarantine_history UNION ALL SELECT * FROM quarantine_history"
BACKUP_COPIES_SQL = """
SELECT 'primary' AS copy, * FROM customers_silver_prior
UNION ALL SELECT 'backup' AS copy, * FROM customers_silver_prior"""

LAYER_COUNTS_SQL = f"""
SELECT 'silver' AS layer, count_if({AUDITED_OK_SQL})::BIGINT AS rows FROM customers_bronze
UNION ALL
SELECT 'quarantine', ((SELECT count(*) FROM quarantine_history)
                      + (SELECT count_if(NOT {AUDITED_OK_SQL}) FROM customers_bronze))::BIGINT"""

_CANDIDATES_SQL = f"""
SELECT customer_id, email, age, {NORMALIZED_SEGMENT_SQL_EXPR} AS segment, updated_at,
       'bronze' AS source, record_id, 1 AS pri
FROM customers_bronze WHERE {AUDITED_OK_SQL} AND updated_at IS NOT NULL
UNION ALL
SELECT customer_id, email, age, segment, updated_at, 'prior', NULL::BIGINT, 0 FROM customers_silver_prior"""

SILVER_UPSERT_SQL = f"""
SELECT customer_id, email, age, segment, updated_at, source, record_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY updated_at DESC, pri DESC, record_id DESC NULLS LAST) AS rn
  FROM ({_CANDIDATES_SQL}))
WHERE rn = 1"""

UPSERT_CHANGE_COUNTS_SQL = f"""
WITH m AS ({SILVER_UPSERT_SQL})
SELECT change, count(*)::BIGINT AS customers FROM (
  SELECT CASE WHEN p.customer_id IS NULL THEN 'inserted'
              WHEN m.source = 'bronze' AND (m.email IS DISTINCT FROM p.email OR m.age IS DISTINCT FROM p.age
                   OR m.segment IS DISTINCT FROM p.segment OR m.updated_at IS DISTINCT FROM p.updated_at)
              THEN 'updated' ELSE 'unchanged' END AS change
  FROM m LEFT JOIN customers_silver_prior p ON m.customer_id = p.customer_id)
GROUP BY change"""

QUARANTINE_REPROCESS_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY quarantined_at, run_id) AS rn
                 FROM quarantine_history) WHERE rn = 1)
SELECT record_id,
       CASE WHEN {AUDITED_OK_SQL} THEN 'release' ELSE 'keep' END AS status,
       {FAILURES_STRING_SQL_EXPR} AS dq_failures_now,
       dq_failures AS dq_failures_before,
       CASE WHEN {AUDITED_OK_SQL} THEN {NORMALIZED_SEGMENT_SQL_EXPR} ELSE segment END AS segment_now
FROM d"""

AUDITED_OUTCOME_WITHOUT_TIME_SQL = f"""
SELECT CASE WHEN {AUDITED_OK_SQL} THEN 'silver' ELSE 'quarantine' END AS layer,
       record_id, customer_id, email, age,
       CASE WHEN {AUDITED_OK_SQL} THEN {NORMALIZED_SEGMENT_SQL_EXPR} ELSE segment END AS segment,
       updated_at, loaded_at, load_id, source_file,
       CASE WHEN NOT {AUDITED_OK_SQL} THEN {FAILURES_STRING_SQL_EXPR} END AS dq_failures
FROM customers_bronze"""

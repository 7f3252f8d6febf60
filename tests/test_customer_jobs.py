"""Jobs really write tables; their read-backs are checked against DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from rowgate.plans import customer_jobs as J
from rowgate.plans import customer_rules
from rowgate.sources.tables import Namespace
from rowgate.workspace import run_namespace
from tests.compare import assert_same_rows, duckdb_rows

DETERMINISTIC = [
    (J.lenient_silver_job, J.LENIENT_INPUT_ROWS_SQL),
    (J.seed_bronze_job, J.SEEDED_ROWS_SQL),
    (J.bronze_table_scan, J.BRONZE_TABLE_SCAN_SQL),
    (J.overwrite_sink, J.OVERWRITE_TWICE_SQL),
    (J.append_sink, J.APPEND_TWICE_SQL),
    (J.backup_sink, J.BACKUP_COPIES_SQL),
    (J.layer_counts, J.LAYER_COUNTS_SQL),
    (J.silver_upsert_job, J.SILVER_UPSERT_SQL),
    (J.upsert_change_counts, J.UPSERT_CHANGE_COUNTS_SQL),
    (J.quarantine_reprocess, J.QUARANTINE_REPROCESS_SQL),
]


@pytest.mark.parametrize("query,sql", DETERMINISTIC, ids=[c[0].__name__ for c in DETERMINISTIC])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, query, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(query(spark, d), sql, d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audited_job_rows_and_single_instant(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = J.audited_quarantine_job(spark, d).cache()
    assert_same_rows(out.drop("quarantined_at"), J.AUDITED_OUTCOME_WITHOUT_TIME_SQL, d)
    stamps = out.groupBy("layer").agg(F.countDistinct("quarantined_at").alias("n"),
                                      F.count_if(F.col("quarantined_at").isNull()).alias("nulls"),
                                      F.count(F.lit(1)).alias("rows")).collect()
    by = {r["layer"]: r for r in stamps}
    assert by["quarantine"]["n"] == 1 and by["quarantine"]["nulls"] == 0
    assert by["silver"]["nulls"] == by["silver"]["rows"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flag_job_matches_flag(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = J.flag_quarantine_job(spark, d).drop("quarantined_at")
    sql = f"""
    SELECT CASE WHEN dq_passed THEN 'silver' ELSE 'quarantine' END AS layer,
           record_id, customer_id, email, age,
           CASE WHEN dq_passed THEN upper(segment) ELSE segment END AS segment,
           updated_at, loaded_at, load_id, source_file
    FROM ({customer_rules.PASS_FLAG_SQL}) WHERE dq_passed IS NOT NULL"""
    assert_same_rows(out, sql, d)


def test_rerun_keeps_silver_and_doubles_quarantine(spark, sf0001):
    raw = customer_rules.bronze(spark, sf0001)
    ns = run_namespace("rerun")
    first = J.run_audited_job(spark, raw, ns)
    s1 = spark.read.table(first.silver).count()
    q1 = spark.read.table(first.quarantine).count()
    J.run_audited_job(spark, raw, ns)
    assert spark.read.table(first.silver).count() == s1
    assert spark.read.table(first.quarantine).count() == 2 * q1


# Made-up rows: three clean, then four with one or more defects.
SEED_ROWS = [
    ("K31", "t.lund@mail.net", 118, "online"),
    ("K17", "wei@firm.co", 19, "Retail"),
    ("K22", None, 44, "WHOLESALE"),
    ("K05", "noor@firm.co", 77, "wholesale"),
    ("", "sam@firm.co", 200, "RETAIL"),
    ("K40", "kim@firm", 33, "partner"),
    ("K41", "lea@firm.co", None, "ONLINE"),
]


def test_seeded_rows_are_split_and_counted(spark):
    ns = run_namespace("seeded")
    assert J.seed_bronze(spark, SEED_ROWS, ns) == 7
    raw = spark.read.table(ns.table(J.BRONZE))
    for run in (1, 2):
        result = J.run_audited_job(spark, raw, ns)
        counts = {r["layer"]: r["rows"] for r in J.layer_counts_of(spark, result).collect()}
        assert counts == {"silver": 3, "quarantine": 4 * run}
    reasons = {r["dq_failures"] for r in spark.read.table(result.quarantine).collect()}
    assert reasons == {"email_invalid", "customer_id_null,age_out_of_range", "email_invalid,segment_unknown", "age_out_of_range"}


def test_lenient_job_keeps_rows_with_id_mail_and_age(spark):
    ns = run_namespace("lenient")
    J.seed_bronze(spark, SEED_ROWS, ns)
    assert J.run_lenient_job(spark, spark.read.table(ns.table(J.BRONZE)), ns) == 7
    kept = {r["customer_id"] for r in spark.read.table(ns.table(J.SILVER)).collect()}
    assert kept == {"K31", "K17", "K05", "K40"}
    assert spark.read.table(ns.table(J.SILVER + "_bkp")).count() == 4


def test_namespaces_are_isolated(spark, sf0001):
    tables = {r["environment"]: r for r in J.namespace_tables(spark, sf0001).collect()}
    whole = customer_rules.bronze(spark, sf0001).count()
    assert tables["dev"]["rows"] == tables["prod"]["rows"] == whole
    spark.sql(f"TRUNCATE TABLE {tables['dev']['qualified_name']}")
    assert spark.read.table(tables["prod"]["qualified_name"]).count() == whole


def test_rerun_without_rejects_leaves_none(spark):
    schema = "customer_id string, email string, age int, segment string, load_id bigint"
    load = lambda age: spark.createDataFrame([("K1", "a@b.net", age, "RETAIL", 3), ("K2", "a@b.net", 5, "RETAIL", 4)], schema)
    ns = run_namespace("corrected")
    name = J.write_quarantine_by_load(spark, load(7), ns)
    J.write_quarantine_by_load(spark, load(70).where("load_id = 3"), ns)
    assert [r["customer_id"] for r in spark.read.table(name).collect()] == ["K2"]


def test_failed_backup_write_raises(spark):
    bad = Namespace("spark_catalog", "no_such_namespace_for_backup")
    with pytest.raises(Exception):
        J.backup_table(spark, spark.range(3), bad.table("t"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_idempotent_by_load(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = J.idempotent_quarantine_by_load(spark, d).cache()
    assert_same_rows(out.drop("quarantined_at"), customer_rules.SPLIT_QUARANTINE_ROWS_SQL, d)
    per_load = out.groupBy("load_id").agg(F.countDistinct("quarantined_at").alias("n"),
                                          F.max("quarantined_at").alias("t")).collect()
    assert all(r["n"] == 1 for r in per_load)
    latest = max(r["load_id"] for r in per_load)
    t_latest = [r["t"] for r in per_load if r["load_id"] == latest][0]
    assert all(r["t"] < t_latest for r in per_load if r["load_id"] != latest)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_processes_pending_loads_once(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = J.incremental_quarantine_job(spark, d).drop("quarantined_at")
    sql = f"""SELECT * FROM ({J.AUDITED_OUTCOME_WITHOUT_TIME_SQL})
              WHERE load_id NOT IN (SELECT load_id FROM load_commits WHERE stage = 'quarantine')"""
    assert_same_rows(out, sql, d)


def test_incremental_rerun_processes_nothing_and_resume_equals_full(spark, sf0001):
    raw = customer_rules.bronze(spark, sf0001)
    ns = run_namespace("resume").create(spark)
    commits = spark.createDataFrame([], "load_id bigint, stage string, run_id bigint, committed_at timestamp_ntz")
    J.overwrite_table(commits, ns.table(J.COMMITS))
    loads = sorted(r["load_id"] for r in raw.select("load_id").distinct().collect())
    # A first run that stopped after the first half of the loads.
    J.run_incremental_job(spark, raw.where(F.col("load_id") <= loads[len(loads) // 2]), ns)
    J.run_incremental_job(spark, raw, ns)
    assert J.run_incremental_job(spark, raw, ns).isEmpty()
    got = J.read_outcome(spark, J.JobResult(ns.table(J.SILVER), ns.table(J.QUARANTINE))).drop("quarantined_at")
    assert_same_rows(got, J.AUDITED_OUTCOME_WITHOUT_TIME_SQL, sf0001)


def test_upsert_rerun_changes_nothing(spark, sf0001):
    ns = run_namespace("upsert2")
    J.init_keyed_silver(spark, spark.read.parquet(os.path.join(sf0001, "customers_silver_prior.parquet")), ns)
    raw = customer_rules.bronze(spark, sf0001)
    name = J.run_silver_upsert(spark, raw, ns)
    first = sorted(spark.read.table(name).collect())
    J.run_silver_upsert(spark, raw, ns)
    assert sorted(spark.read.table(name).collect()) == first


def test_reprocess_rerun_releases_nothing(spark, sf0001):
    ns = run_namespace("reproc2").create(spark)
    J.overwrite_table(spark.read.parquet(os.path.join(sf0001, "quarantine_history.parquet")), ns.table(J.QUARANTINE))
    first = J.run_quarantine_reprocess(spark, ns)
    released = first.where(F.col("status") == "release").count()
    assert spark.read.table(ns.table(J.SILVER)).count() == released
    second = J.run_quarantine_reprocess(spark, ns)
    assert second.where(F.col("status") == "release").count() == 0

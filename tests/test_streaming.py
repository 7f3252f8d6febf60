"""Stream jobs over a landing folder the tests fill one load at a time."""

import os

import pytest
from pyspark.sql import functions as F

from rowgate.plans import customer_jobs as J
from rowgate.streaming import customer_streams as S
from rowgate.workspace import run_namespace, scratch_path
from tests.compare import assert_same_rows, duckdb_rows


def _land(bronze, landing, loads):
    for load_id in loads:
        bronze.where(F.col("load_id") == load_id).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def bronze_loads(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    bronze = spark.read.parquet(os.path.join(d, "customers_bronze.parquet"))
    loads = [r["load_id"] for r in bronze.select("load_id").distinct().orderBy("load_id").collect()]
    return d, bronze, loads


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_stream_quarantine_resumes_exactly_once(spark, bronze_loads):
    d, bronze, loads = bronze_loads
    landing, ckpt, ns = scratch_path(spark, "landing"), scratch_path(spark, "ckpt"), run_namespace("sq")
    _land(bronze, landing, loads[:1])
    S.run_available(S.start_stream_quarantine(_stream(spark, landing, bronze.schema), ns, ckpt))
    # The job stops; more loads land; the job restarts from its checkpoint.
    _land(bronze, landing, loads[1:])
    S.run_available(S.start_stream_quarantine(_stream(spark, landing, bronze.schema), ns, ckpt))
    out = S.read_stream_outcome(spark, ns, bronze.columns).cache()
    assert_same_rows(out.drop("quarantined_at"), J.AUDITED_OUTCOME_WITHOUT_TIME_SQL, d)
    # One instant per micro-batch.
    q = spark.read.table(ns.table(S.QUARANTINE)).groupBy("batch_id").agg(F.countDistinct("quarantined_at").alias("n"))
    assert all(r["n"] == 1 for r in q.collect())


def test_replayed_batch_replaces_its_rows(spark, bronze_loads):
    _, bronze, loads = bronze_loads
    ns = run_namespace("replay").create(spark)
    batch = bronze.where(F.col("load_id") == loads[0])
    S.write_validated_batch(batch, 0, spark, ns)
    S.write_validated_batch(batch, 0, spark, ns)
    total = spark.read.table(ns.table(S.SILVER)).count() + spark.read.table(ns.table(S.QUARANTINE)).count()
    assert total == batch.count()


def test_dedup_keeps_each_record_once(spark, bronze_loads):
    d, bronze, loads = bronze_loads
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "dedup")
    _land(bronze, landing, loads)
    S.run_available(S.start_file_sink(S.dedup_records(_stream(spark, landing, bronze.schema)), out,
                                      scratch_path(spark, "ckpt")))
    got = spark.read.schema(bronze.schema).parquet(out)
    assert_same_rows(got.select(*bronze.columns), "SELECT DISTINCT * FROM customers_bronze", d)


HOURLY_SQL = """
WITH f AS (SELECT date_trunc('hour', loaded_at) AS window_start, {reasons} AS r FROM customers_bronze),
n(failure_name) AS (VALUES ('customer_id_null'), ('email_invalid'), ('age_out_of_range'), ('segment_unknown'))
SELECT window_start, failure_name,
       count_if(list_contains(string_split(r, ','), failure_name))::BIGINT AS failures,
       count(*)::BIGINT AS rows
FROM f, n GROUP BY ALL HAVING count_if(list_contains(string_split(r, ','), failure_name)) >= 1"""


def test_hourly_counts_emit_closed_windows_and_flush_the_rest(spark, bronze_loads):
    from rowgate.plans.customer_rules import FAILURES_STRING_SQL_EXPR

    d, bronze, loads = bronze_loads
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "hourly")
    _land(bronze, landing, loads)
    q = S.run_available(S.start_file_sink(S.hourly_failure_counts(_stream(spark, landing, bronze.schema)), out,
                                          scratch_path(spark, "ckpt")))
    emitted = spark.read.parquet(out)
    assert emitted.count() > 0
    closed = S.close_open_windows(emitted, spark.read.parquet(landing), S.hourly_failure_counts_batch,
                                  S.final_watermark(q), "loaded_at", "window_start", "hour")
    assert_same_rows(closed.all(), HOURLY_SQL.format(reasons=FAILURES_STRING_SQL_EXPR), d)


@pytest.mark.parametrize("delay,drops", [("1000 days", False), ("1 hour", None)])
def test_late_rows_only_dropped_behind_the_watermark(spark, bronze_loads, delay, drops):
    d, bronze, loads = bronze_loads
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "late")
    _land(bronze, landing, loads)
    stream = S.counts_by_change_day(_stream(spark, landing, bronze.schema), delay=delay)
    q = S.run_available(S.start_file_sink(stream, out, scratch_path(spark, "ckpt")))
    emitted = spark.read.parquet(out)
    closed = S.close_open_windows(emitted, spark.read.parquet(landing), S.counts_by_change_day_batch,
                                  S.final_watermark(q), "updated_at", "day_start", "day").all()
    got = {r["day_start"]: r["rows"] for r in closed.collect()}
    want = duckdb_rows(
        "SELECT date_trunc('day', updated_at) AS d, count(*) AS n FROM customers_bronze "
        "WHERE updated_at IS NOT NULL GROUP BY 1", d)
    want = {k.to_pydatetime(): int(v) for k, v in zip(want["d"], want["n"])}
    assert len(got) == closed.count()
    assert set(got) <= set(want)
    assert all(got[k] <= want[k] for k in got)
    if drops is False:
        assert got == want


def test_state_has_no_more_parts_than_the_cluster_runs_at_once(spark, bronze_loads):
    _, bronze, loads = bronze_loads
    landing, progress = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    _land(bronze, landing, loads[:1])
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        S.run_available(S.start_file_sink(S.dedup_records(_stream(spark, landing, bronze.schema)),
                                          scratch_path(spark, "dedup"), progress))
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    parts = [p for p in os.listdir(os.path.join(progress.removeprefix("file:"), "state", "0")) if p.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism


def test_counts_per_window_keep_their_state_in_few_parts(spark, bronze_loads):
    _, bronze, loads = bronze_loads
    landing, progress = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    _land(bronze, landing, loads[:1])
    S.run_available(S.start_file_sink(S.counts_by_change_day(_stream(spark, landing, bronze.schema)),
                                      scratch_path(spark, "late"), progress, state_parts=S.WINDOW_STATE_PARTS))
    parts = [p for p in os.listdir(os.path.join(progress.removeprefix("file:"), "state", "0")) if p.isdigit()]
    assert 0 < len(parts) <= S.WINDOW_STATE_PARTS

"""Rejected rows returned as CSV, and masked copies."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowgate.operators import validate as V
from rowgate.plans import customer_exchange as X
from rowgate.plans.customer_rules import SPLIT_QUARANTINE_ROWS_SQL, bronze
from rowgate.workspace import scratch_path
from tests.compare import assert_same_rows
from tests.test_customer_publishing import raw

RETURNED_SQL = f"SELECT source_file, record_id, customer_id, email, age, segment, dq_failures FROM ({SPLIT_QUARANTINE_ROWS_SQL})"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returned_rows_are_the_rejected_ones(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(X.quarantine_return_job(spark, d), RETURNED_SQL, d)


def test_no_value_changes_on_its_way_through_csv(spark):
    odd = [None, "", " ", '"', '""', 'a"b', "a,b", " a ", "\ta\t", "a\nb", "a\r\nb", "a\rb", "\r", "\n", "\\", '\\"', "#a", "é漢😀", "null", "-", "'"]
    rows = raw(spark, [(i, value, odd[-1 - i], None, value, None, 1) for i, value in enumerate(odd)])
    rows = rows.withColumn("source_file", F.when(F.col("record_id") % 2 == 0, "2024-01").otherwise("in/ü = 1%.csv"))
    folder = scratch_path(spark, "returns-test")
    X.write_returns(rows, folder)
    columns = ["source_file", "record_id", "customer_id", "email", "age", "segment"]
    assert sorted(X.read_returns(spark, folder).select(*columns).collect(), key=lambda r: r[1]) == rows.select(*columns).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masked_rows_keep_joins_and_rule_results(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    real = bronze(spark, d).select("record_id", "customer_id", "email", "age", "segment", "updated_at")
    prior = spark.read.parquet(os.path.join(d, "customers_silver_prior.parquet"))
    copy = X.masked_dev_copy_job(spark, d, "one key").cache()
    failures = lambda rows: Counter(map(tuple, rows.select("record_id", "age", "segment", V.failure_string(V.rule_checks(rows))).collect()))
    assert failures(copy.where("layer = 'bronze'")) == failures(real)
    assert copy.where("layer = 'silver'").count() == prior.count()
    for column in ("customer_id", "email"):
        count = lambda *tables: sorted(Counter(r[0] for t in tables for r in t.select(column).collect()).values())
        assert count(copy) == count(real, prior)
        seen = {r[0] for t in (real, prior) for r in t.select(column).collect() if r[0] and r[0].strip()}
        assert not seen & {r[0] for r in copy.select(column).collect()}
    again, other = (X.masked_dev_copy_job(spark, d, key) for key in ("one key", None))
    assert copy.exceptAll(again).isEmpty()
    assert copy.where("length(trim(email)) > 9").select("email").intersect(other.select("email")).isEmpty()


def test_masking_needs_a_key(spark):
    with pytest.raises(ValueError):
        X.run_masked_copy(None, None, "", None)

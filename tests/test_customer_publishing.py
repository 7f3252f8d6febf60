"""Histories, gated loads, repairs, own rules and reconciliation, against SQL and hand-worked rows."""

import os
from datetime import datetime as at

import pytest
from rowgate.operators.history import versions
from rowgate.plans import customer_jobs as J
from rowgate.sinks.tables import replace_table
from rowgate.workspace import run_namespace
RAW = ("record_id long, customer_id string, email string, age int, segment string, "
       "updated_at timestamp_ntz, loaded_at timestamp_ntz, load_id long, source_file string")
PRIOR = "customer_id string, email string, age int, segment string, updated_at timestamp_ntz"


def raw(spark, rows):
    """Made-up raw records: (record_id, customer_id, email, age, segment, updated_at, load_id)."""
    return spark.createDataFrame([(*r[:6], at(2025, 6, 1), r[6], "f") for r in rows], RAW)


def test_history_over_days_with_many_and_few_records(spark):
    # Hours of each day's records, with their values; NULL is a value too.
    days = [[(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, None), (7, 2)], [(1, 2)], [(2, 2), (3, 2)], [(1, 2), (4, 5), (9, 5)], [(3, 5), (5, 6), (8, 7)], [(0, None)]]
    records = [(key, at(2024, 5, day, hour), value) for key in ("A", "B") for day, day_records in enumerate(days, 1) for hour, value in day_records]
    odd = [(None, at(2024, 5, 1), 1), (None, at(2024, 5, 2), 2), ("A", None, 9), ("C", None, 1)]
    made = versions(spark.createDataFrame(records + odd, "id string, at timestamp_ntz, value int"), "id", "at", ["value"])
    starts = [(r[1], r[2]) for i, r in enumerate(records) if r[0] == "A" and (i == 0 or r[2] != records[i - 1][2])]
    ends = [*(start for start, _ in starts[1:]), None]
    rows = [(key, value, start, end, end is None) for key in ("A", "B") for (start, value), end in zip(starts, ends)]
    assert [tuple(r) for r in made.orderBy("id", "valid_from").collect()] == rows


def test_a_failed_write_leaves_the_old_table(spark):
    name = run_namespace("replace").create(spark).table("kept")
    old = [(i,) for i in range(5)]
    replace_table(spark.createDataFrame(old, "id long"), name)
    fails = spark.range(100).union(spark.range(1).selectExpr("CAST(raise_error('made to fail') AS long) AS id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(fails, name)
    assert sorted(map(tuple, spark.read.table(name).collect())) == old
    replace_table(spark.read.table(name).where("id > 2"), name)  # may read what it replaces
    assert sorted(map(tuple, spark.read.table(name).collect())) == old[3:]
    spark.range(1).write.mode("append").saveAsTable(name)
    assert spark.read.table(name).count() == 3
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark.range(1).toDF("other"), name)


def test_a_repeated_release_adds_no_row_twice(spark, sf0001):
    ns = run_namespace("release").create(spark)
    history = spark.read.parquet(os.path.join(sf0001, "quarantine_history.parquet"))
    replace_table(history, ns.table(J.QUARANTINE))
    released = J.run_quarantine_reprocess(spark, ns).where("status = 'release'").count()
    replace_table(history, ns.table(J.QUARANTINE))  # as if the run had stopped before this table was replaced
    J.run_quarantine_reprocess(spark, ns)
    assert spark.read.table(ns.table(J.SILVER)).count() == released > 0

"""Physical plans: validation stays narrow, filters reach the scan, the audit parses once."""

import contextlib
import io
import os

from rowgate.plans import code_audit, customer_reports, customer_rules


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_validation_is_narrow_and_pushes_null_tests(spark, sf001):
    good = plan(customer_rules.split_good_rows(spark, sf001))
    bad = plan(customer_rules.split_quarantine_rows(spark, sf001))
    for p in (good, bad):
        assert "Exchange" not in p
        assert "EvalPython" not in p and "ArrowEvalPython" not in p
        assert "WholeStageCodegen" in p or "*(1)" in p
    pushed = good.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(customer_id)", "IsNotNull(email)", "IsNotNull(age)", "GreaterThanOrEqual(age,18)"):
        assert f in pushed


def test_rule_query_reads_only_its_columns(spark, sf001):
    p = plan(customer_rules.rule_present(spark, sf001))
    assert "ReadSchema: struct<record_id:bigint,customer_id:string>" in p


def test_audit_parses_each_file_once_and_reads_two_columns(spark, sf001):
    p = plan(code_audit.audit_findings(spark, sf001))
    assert p.count("MapInArrow") == 1
    assert "ReadSchema: struct<path:string,content:binary>" in p
    assert "StringEndsWith(path,.py)" in p
    assert "Window" not in p


def test_pick_per_key_aggregates_partially_without_window(spark, sf001):
    p = plan(customer_reports.latest_record_per_customer(spark, sf001))
    assert "partial_max" in p
    assert "Window" not in p


def test_per_load_counts_use_one_partial_aggregation(spark, sf001):
    p = plan(customer_reports.failure_counts_by_rule(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_count" in p

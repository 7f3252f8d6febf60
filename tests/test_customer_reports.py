"""Reports against their DuckDB statements, and estimates against exact answers."""

import os

import pytest

from rowgate.plans import customer_reports as Q
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (Q.failure_counts_by_rule, Q.FAILURE_COUNTS_BY_RULE_SQL),
    (Q.failure_combination_counts, Q.FAILURE_COMBINATION_COUNTS_SQL),
    (Q.segment_distribution, Q.SEGMENT_DISTRIBUTION_SQL),
    (Q.row_count, Q.ROW_COUNT_SQL),
    (Q.size_class, Q.SIZE_CLASS_SQL),
    (Q.column_null_profile, Q.COLUMN_NULL_PROFILE_SQL),
    (Q.hot_customer_ids, Q.HOT_CUSTOMER_IDS_SQL),
    (Q.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (Q.bronze_exact_duplicates, Q.BRONZE_EXACT_DUPLICATES_SQL),
    (Q.latest_record_per_customer, Q.LATEST_RECORD_PER_CUSTOMER_SQL),
    (Q.shared_email_customers, Q.SHARED_EMAIL_CUSTOMERS_SQL),
    (Q.load_failure_rate_outliers, Q.LOAD_FAILURE_RATE_OUTLIERS_SQL),
    (Q.quarantine_history_dedup, Q.QUARANTINE_HISTORY_DEDUP_SQL),
    (Q.quarantine_daily_trend, Q.QUARANTINE_DAILY_TREND_SQL),
    (Q.stopped_loads, Q.STOPPED_LOADS_SQL),
    (Q.rule_failure_drift, Q.RULE_FAILURE_DRIFT_SQL),
    (Q.quarantine_release_trend, Q.QUARANTINE_RELEASE_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(query(spark, d), sql, d)


def test_null_profile_of_odd_values_and_of_no_rows(spark):
    from rowgate.operators.profiling import column_null_profile

    rows = [(1, " ", 0.0), (1, "", -0.0), (None, None, float("nan")), (2, "x", float("nan")), (2, "x ", None), (2, "x", 1.5)]
    df = spark.createDataFrame(rows, "`a.b` long, s string, d double")
    profile = lambda of: sorted(map(tuple, column_null_profile(of).collect()))
    assert profile(df) == [("a.b", 1, 0, 2), ("d", 1, 0, 3), ("s", 1, 2, 4)]
    assert profile(df.where("false")) == [("a.b", 0, 0, 0), ("d", 0, 0, 0), ("s", 0, 0, 0)]


def test_null_profile_holds_no_row_of_all_columns_for_each_value(spark, data_root):
    found = Q.column_null_profile(spark, os.path.join(data_root, "odd"))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["load_id"]: r["approx_customers"] for r in Q.approx_distinct_customers_by_load(spark, d).collect()}
    exact = duckdb_rows(
        "SELECT load_id, count(DISTINCT customer_id) AS d FROM customers_bronze GROUP BY load_id", d
    )
    assert set(got) == set(exact["load_id"])
    for load_id, dv in zip(exact["load_id"], exact["d"]):
        assert abs(got[load_id] - dv) <= 0.05 * dv + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ages = sorted(duckdb_rows("SELECT age FROM customers_bronze WHERE age IS NOT NULL", d)["age"].tolist())
    n = len(ages)
    rows = Q.approx_age_quantiles(spark, d).collect()
    assert sorted(r["q"] for r in rows) == [0.25, 0.5, 0.75, 0.99]
    import math

    for r in rows:
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, a in enumerate(ages) if a == r["age"]]
        assert positions, "estimate must be a value present in the data"
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_rate_drift_on_built_series(spark):
    from rowgate.operators.profiling import rate_drift

    # Series "a": six flat loads at 0 %, then a jump to 10 %; "b": steady
    # noise, then an ordinary value; "c": too little history to judge.
    rows = [("a", i, 0.0) for i in range(6)] + [("a", 6, 0.10)]
    rows += [("b", i, 0.2 + (0.01 if i % 2 else -0.01)) for i in range(8)] + [("b", 8, 0.21)]
    rows += [("c", 0, 0.0), ("c", 1, 0.9)]
    df = spark.createDataFrame(rows, "s string, step long, failure_rate double")
    out = {(r["s"], r["step"]): r for r in rate_drift(df, "s", ["step"]).collect()}
    assert out[("a", 6)]["drift"] and abs(out[("a", 6)]["z"] - 10.0) < 1e-9
    assert out[("a", 6)]["trailing_loads"] == 6
    assert not any(out[("a", i)]["drift"] for i in range(6))
    assert out[("a", 0)]["trailing_loads"] == 0 and out[("a", 0)]["trailing_mean"] is None
    assert not out[("b", 8)]["drift"]
    assert out[("c", 1)]["z"] is None and not out[("c", 1)]["drift"]

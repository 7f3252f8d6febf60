"""Row-level validation queries against their DuckDB statements."""

from datetime import datetime, timezone

import pytest

from rowgate.plans import customer_rules as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.rule_present, Q.RULE_PRESENT_SQL),
    (Q.rule_email, Q.RULE_EMAIL_SQL),
    (Q.rule_int_range, Q.RULE_INT_RANGE_SQL),
    (Q.rule_allowed_values, Q.RULE_ALLOWED_VALUES_SQL),
    (Q.failure_list, Q.FAILURE_LIST_SQL),
    (Q.failure_string, Q.FAILURE_STRING_SQL),
    (Q.split_good_rows, Q.SPLIT_GOOD_ROWS_SQL),
    (Q.split_quarantine_rows, Q.SPLIT_QUARANTINE_ROWS_SQL),
    (Q.pass_flag, Q.PASS_FLAG_SQL),
    (Q.route_by_flag_lost_rows, Q.ROUTE_BY_FLAG_LOST_ROWS_SQL),
    (Q.lenient_clean, Q.LENIENT_CLEAN_SQL),
    (Q.normalize_segment, Q.NORMALIZE_SEGMENT_SQL),
    (Q.uppercase_segment, Q.UPPERCASE_SEGMENT_SQL),
    (Q.fill_missing_segment, Q.FILL_MISSING_SEGMENT_SQL),
    (Q.lineage_columns, Q.LINEAGE_COLUMNS_SQL),
    (Q.rule_table_validation, Q.RULE_TABLE_VALIDATION_SQL),
    (Q.profile_disagreement, Q.PROFILE_DISAGREEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    import os

    d = os.path.join(data_root, folder)
    assert_same_rows(query(spark, d), sql, d)


def test_quarantine_stamp_gives_all_rows_one_instant_and_changes_nothing_else(spark, odd):
    stamped = Q.quarantine_stamp(spark, odd, datetime(2025, 3, 1, 12, tzinfo=timezone.utc))
    assert [r[0].isoformat() for r in stamped.selectExpr("CAST(quarantined_at AS timestamp_ntz)").distinct().collect()] == ["2025-03-01T12:00:00"]
    history = spark.read.parquet(f"{odd}/quarantine_history.parquet").drop("quarantined_at", "run_id")
    rows = stamped.drop("quarantined_at")
    assert rows.exceptAll(history).isEmpty() and history.exceptAll(rows).isEmpty()
    assert Q.quarantine_stamp(spark, odd).select("quarantined_at").distinct().count() == 1

"""Rule semantics on small hand-built rows, including the three-profile edge matrix."""

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.columns import fill_missing, normalize_category
from rowgate.functions.rules import CUSTOMER_RULES, allowed, int_range, matches, present
from rowgate.functions.text import BLANK_CLASS, EMAIL_PATTERN
from rowgate.operators import profiling as P
from rowgate.operators import validate as V

BRONZE4 = "customer_id string, email string, age int, segment string"


def _eval(spark, values, ddl, rule):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(rule(df.schema, "v")).collect()]


def test_text_is_present_unless_blank_only(spark):
    assert _eval(spark, ["\t\u2003", None, "0", " x"], "v string", present) == [False, False, True, True]
    assert _eval(spark, [None, -1], "v int", present) == [False, True]


def test_mail_needs_one_at_sign_and_a_letter_ending(spark):
    cases = {"a@b.co\n": True, "a@b@c.com": False, "a b@c.com": False, "a@b.c0": False, "a@b.c.de": True, "a@b.d": False}
    assert _eval(spark, list(cases), "v string", matches) == list(cases.values())


def test_configured_pattern_is_matched_whole(spark):
    rule = lambda schema, name: matches(schema, name, "\\Aa|b\\z")
    assert _eval(spark, ["abc", "a", "b", "xb"], "v string", rule) == [False, True, True, False]


def test_range_takes_whole_numbers_and_may_be_open(spark):
    assert _eval(spark, [121, 120, None, 18, 17], "v bigint", int_range) == [False, True, False, True, False]
    assert _eval(spark, [44.0], "v float", int_range) == [False]
    assert _eval(spark, [-5, 500, None], "v int", lambda s, n: int_range(s, n, None, 120)) == [True, False, False]


def test_category_ignores_case_and_padding(spark):
    cases = {"wholesale\t": ("WHOLESALE", True), "RETAILER": ("UNKNOWN", False), "": ("UNKNOWN", False), "oNLINE": ("ONLINE", True)}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    got = df.select(normalize_category(F.col("v")), allowed(df.schema, "v")).collect()
    assert [tuple(r) for r in got] == list(cases.values())


def test_only_null_is_filled(spark):
    df = spark.createDataFrame([("x",), (" ",), (None,)], "v string")
    assert [r[0] for r in df.select(fill_missing(F.col("v"))).collect()] == ["x", " ", "MISSING"]


def test_split_keeps_rejects_raw_with_all_their_reasons(spark):
    # Made-up rows: a padded but clean one, one with two defects, one with none of its fields right.
    rows = [("K7", " q@shop.net ", 18, " online"), ("K8", "q@shop.net", 130, "b2b"), (" ", "q@shop", None, None)]
    good, bad = V.split_valid_invalid(spark.createDataFrame(rows, BRONZE4))
    assert [tuple(r) for r in good.collect()] == [("K7", " q@shop.net ", 18, "ONLINE")]
    assert sorted(tuple(r)[-1] for r in bad.collect()) == [
        "age_out_of_range,segment_unknown", "customer_id_null,email_invalid,age_out_of_range,segment_unknown"]


def test_absent_column_fails_and_text_email_is_required(spark):
    df = spark.createDataFrame([("C1", 40)], "customer_id string, age int")
    assert df.select(V.failure_string(V.rule_checks(df))).first()[0] == "email_invalid,segment_unknown"
    wrong = spark.createDataFrame([("C1", 5, 40, "RETAIL")], "customer_id string, email int, age int, segment string")
    with pytest.raises(TypeError):
        V.rule_checks(wrong)


# Profile edge matrix: overrides of the valid row ("K1", "u@example.org", 40, "RETAIL") with the
# expected audited reasons ("" = clean), flag value and lenient outcome.
BASE = {"customer_id": "K1", "email": "u@example.org", "age": 40, "segment": "RETAIL"}
MATRIX = [
    ({}, "", True, True),
    ({"customer_id": None}, "customer_id_null", False, False),
    ({"customer_id": ""}, "customer_id_null", True, True),
    ({"customer_id": "\t\u00a0"}, "customer_id_null", True, True),
    ({"email": None}, "email_invalid", None, False),
    ({"email": "u@v@example.org"}, "email_invalid", False, True),
    ({"email": "u@example.c"}, "email_invalid", False, True),
    ({"email": "u@.org"}, "email_invalid", False, True),
    ({"email": "u@example..org"}, "", True, True),
    ({"email": " u@example.org "}, "", False, True),
    ({"email": "u\u00a0v@example.org"}, "email_invalid", True, True),
    ({"email": "u@example.org\n"}, "", True, True),
    ({"age": None}, "age_out_of_range", None, False),
    ({"age": 17}, "age_out_of_range", False, False),
    ({"age": 18}, "", True, True),
    ({"age": 120}, "", True, True),
    ({"age": 121}, "age_out_of_range", False, False),
    ({"segment": None}, "segment_unknown", None, True),
    ({"segment": " online "}, "", False, True),
    ({"segment": "B2B"}, "segment_unknown", False, True),
    ({"segment": "reta\u0131l"}, "", True, True),
    ({"email": None, "age": 5}, "email_invalid,age_out_of_range", False, False),
]


def test_profile_matrix(spark):
    rows = [({**BASE, **o}) for o, _, _, _ in MATRIX]
    df = spark.createDataFrame([(i, r["customer_id"], r["email"], r["age"], r["segment"]) for i, r in enumerate(rows)],
                               "i int, " + BRONZE4)
    out = V.add_pass_flag(df).select(
        "i", V.failure_string(V.rule_checks(df)).alias("reasons"), "dq_passed"
    ).orderBy("i").collect()
    kept = {r["i"] for r in V.lenient_clean(df).select("i").collect()}
    for (o, reasons, flag, lenient), r in zip(MATRIX, out):
        assert (r["reasons"], r["dq_passed"], r["i"] in kept) == (reasons, flag, lenient), o


@pytest.mark.parametrize("n,label", [(0, "EMPTY"), (1, "SMALL"), (100, "SMALL"), (101, "MEDIUM"), (1000, "MEDIUM"),
                                     (1001, "LARGE"), (10000, "LARGE"), (10001, "HUGE")])
def test_size_class_boundaries(spark, n, label):
    r = P.size_classes({"t": spark.range(n)}).first()
    assert (r["rows"], r["size_class"]) == (n, label)


text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aZ@. \t\u00a0\u3000retailONLINE0")), max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, text, st.one_of(st.none(), st.integers(-5, 200)), text), max_size=30))
def test_split_is_a_partition(spark, rows):
    df = spark.createDataFrame(rows + rows[:3], BRONZE4)
    good, bad = V.split_valid_invalid(df)
    assert good.count() + bad.count() == df.count()
    assert bad.where((F.col("dq_failures") == "") | F.col("dq_failures").isNull()).count() == 0
    reasons = df.select(V.failure_string(V.rule_checks(df, CUSTOMER_RULES)).alias("r"))
    assert reasons.where(F.col("r") == "").count() == good.count()
    assert good.repartition(3).count() == good.coalesce(1).count()


def test_usual_emails_are_told_fast(spark):
    usual = "concat('name.surname', id, '@mailbox', id % 100, '.example')"
    emails = spark.range(0, 400_000, 1, 1).selectExpr(f"{usual} AS email").cache()
    assert emails.count() == 400_000
    slow = f"\\A[^@{BLANK_CLASS}]+@[^@{BLANK_CLASS}]+\\.[A-Za-z]{{2,}}\\z"

    def seconds(pattern):
        began = time.perf_counter()
        assert emails.where(~matches(emails.schema, "email", pattern)).count() == 0
        return time.perf_counter() - began

    took = [(seconds(EMAIL_PATTERN), seconds(slow)) for _ in range(3)]
    assert min(t for t, _ in took) < 0.6 * min(t for _, t in took)
    emails.unpersist()


def test_emails_beyond_ascii_keep_their_rule(spark):
    emails = ["ünal@example.org", "u@bücher.example", "　u@example.org ", "u　v@example.org", "u v@example.org"]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    assert [r[0] for r in df.select(matches(df.schema, "email")).collect()] == [True, True, True, False, False]

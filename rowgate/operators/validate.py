"""Validation profiles as DataFrame transforms.

Three profiles exist and deliberately disagree on edge cases:

* **audited** — the four named rules with blank trimming and strict NULL
  handling; every row lands on exactly one side of the split.
* **flag** — the original job's untrimmed three-valued ``dq_passed`` flag.
  Rows whose flag is NULL reach neither side when routed.
* **lenient** — the older filter on id, email and age presence only.

All of them are narrow projections and filters: no shuffle, no Python, and the
row conditions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.columns import normalize_category, uppercase
from rowgate.functions.rules import CUSTOMER_RULES, Condition, Rule, flag_terms, lenient_keep, pass_flag


def rule_checks(df: DataFrame, rules: Sequence[Rule | Condition] = CUSTOMER_RULES) -> list[tuple[Rule | Condition, Column]]:
    """Pair each rule with its never-NULL pass condition for ``df``."""
    return [(r, r.passes(df.schema)) for r in rules]


def all_pass(checks: Sequence[tuple[Rule | Condition, Column]]) -> Column:
    """True when every rule passes."""
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (ok for _, ok in checks))


def failure_list(checks: Sequence[tuple[Rule | Condition, Column]]) -> Column:
    """Array of failed rule names in rule order; empty (never NULL) when clean."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~ok, F.lit(r.failure)) for r, ok in checks]))


def failure_string(checks: Sequence[tuple[Rule | Condition, Column]]) -> Column:
    """Failed rule names joined by ',' without spaces; '' when clean."""
    if not checks:
        return F.lit("")
    return F.concat_ws(",", *[F.when(~ok, F.lit(r.failure)) for r, ok in checks])


def with_failures(df: DataFrame, rules: Sequence[Rule | Condition] = CUSTOMER_RULES, name: str = "failures") -> DataFrame:
    return df.withColumn(name, failure_list(rule_checks(df, rules)))


def split_valid_invalid(
    df: DataFrame,
    rules: Sequence[Rule | Condition] = CUSTOMER_RULES,
    category_col: str | None = "segment",
) -> tuple[DataFrame, DataFrame]:
    """Audited split: (good rows, rejected rows with ``dq_failures``).

    Good rows get only ``category_col`` normalised; rejected rows keep their
    raw values.  Both sides are lazy filters over the same input, and the good
    side's conjunction of ``IS NOT NULL`` tests reaches the Parquet scan.
    """
    checks = rule_checks(df, rules)
    ok = all_pass(checks)
    good = df.where(ok)
    if category_col is not None and category_col in df.columns:
        good = good.withColumn(category_col, normalize_category(F.col(category_col)))
    bad = df.where(~ok).withColumn("dq_failures", failure_string(checks))
    return good, bad


def audited_outcome(
    df: DataFrame,
    rules: Sequence[Rule | Condition] = CUSTOMER_RULES,
    category_col: str = "segment",
    quarantined_at: Column | None = None,
) -> DataFrame:
    """One row per input row with its layer, as the audited job writes it.

    Silver rows carry a normalised category and NULL reason and time;
    quarantine rows keep raw values, their reasons and one shared instant.
    """
    checks = rule_checks(df, rules)
    ok = all_pass(checks)
    stamp = quarantined_at if quarantined_at is not None else F.current_timestamp()
    cols = []
    for c in df.columns:
        if c == category_col:
            cols.append(F.when(ok, normalize_category(F.col(c))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(
        F.when(ok, F.lit("silver")).otherwise(F.lit("quarantine")).alias("layer"),
        *cols,
        F.when(~ok, failure_string(checks)).alias("dq_failures"),
        F.when(~ok, stamp).alias("quarantined_at"),
    )


def add_pass_flag(df: DataFrame, name: str = "dq_passed") -> DataFrame:
    """Add the original job's three-valued flag; nothing is trimmed."""
    return df.withColumn(name, pass_flag())


def route_by_flag(
    flagged: DataFrame, flag_col: str = "dq_passed", on_unknown: str = "drop"
) -> tuple[DataFrame, DataFrame]:
    """Route on the flag: (true rows, false rows), flag dropped.

    ``on_unknown="drop"`` reproduces the original job, where NULL-flag rows
    reach neither side; ``"quarantine"`` sends them to the reject side.
    """
    flag = F.col(flag_col)
    silver = flagged.where(flag).drop(flag_col)
    if on_unknown == "drop":
        rejected = flagged.where(~flag)
    elif on_unknown == "quarantine":
        rejected = flagged.where(~flag.eqNullSafe(True))
    else:
        raise ValueError("on_unknown must be 'drop' or 'quarantine'")
    return silver, rejected.drop(flag_col)


def lost_by_flag(df: DataFrame) -> DataFrame:
    """Rows whose flag is NULL, with the names of the NULL terms."""
    terms = flag_terms()
    null_terms = F.array_compact(
        F.array(*[F.when(terms[k].isNull(), F.lit(k)) for k in ("email", "age", "segment")])
    )
    return df.where(pass_flag().isNull()).withColumn("null_terms", null_terms)


def lineage_columns(
    df: DataFrame, processed_by: str = "legacy_pipeline", layer: str = "silver"
) -> DataFrame:
    """Tag rows with the producing job and the layer."""
    return df.withColumns({"processed_by": F.lit(processed_by), "layer": F.lit(layer)})


def quarantine_stamp(df: DataFrame, at: datetime | None = None, name: str = "quarantined_at") -> DataFrame:
    """Add one quarantine instant for the whole write (the query's start time by default)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, stamp)


def lenient_clean(df: DataFrame, processed_by: str = "legacy_pipeline", layer: str = "silver") -> DataFrame:
    """Older lenient cleaning: presence filter, upper-cased segment, lineage tags."""
    kept = df.where(lenient_keep()).withColumn("segment", uppercase(F.col("segment")))
    return lineage_columns(kept, processed_by, layer)


def profile_outcomes(df: DataFrame, rules: Sequence[Rule | Condition] = CUSTOMER_RULES) -> DataFrame:
    """Per row: audited, flag and lenient outcomes side by side."""
    ok = all_pass(rule_checks(df, rules))
    flag = pass_flag()
    return df.withColumns(
        {
            "audited": F.when(ok, "silver").otherwise("quarantine"),
            "flag": F.when(flag, "silver").when(~flag, "quarantine").otherwise("lost"),
            "lenient": F.when(lenient_keep(), "kept").otherwise("dropped"),
        }
    )


def profile_disagreement(df: DataFrame, rules: Sequence[Rule | Condition] = CUSTOMER_RULES) -> DataFrame:
    """Rows where the three profiles do not agree."""
    o = profile_outcomes(df, rules)
    agree = (
        (F.col("audited") == "silver") & (F.col("flag") == "silver") & (F.col("lenient") == "kept")
    ) | (
        (F.col("audited") == "quarantine") & (F.col("flag") == "quarantine") & (F.col("lenient") == "dropped")
    )
    return o.where(~agree)

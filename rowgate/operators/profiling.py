"""Counting and profiling operators.

All of them aggregate partially on the map side first, so the shuffle carries
one small row per group and partition, never raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.rules import CUSTOMER_RULES, Rule
from rowgate.functions.text import is_blank
from rowgate.operators.validate import failure_string, rule_checks

# Upper bounds of the size classes, in order; above the last one is HUGE.
SIZE_CLASSES: tuple[tuple[int, str], ...] = (
    (0, "EMPTY"),
    (100, "SMALL"),
    (1_000, "MEDIUM"),
    (10_000, "LARGE"),
)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows, counted on the executors."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def size_class(n: Column) -> Column:
    """Label a row count: EMPTY, SMALL, MEDIUM, LARGE or HUGE."""
    expr = None
    for bound, label in SIZE_CLASSES:
        cond = n <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("HUGE"))


def size_classes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count and size class.

    Each count is a global aggregate, so an empty table still gives a row.
    """
    parts = [
        row_count(df).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.withColumn("size_class", size_class(F.col("rows")))


def failure_counts_by_group(
    df: DataFrame,
    group_col: str,
    rules: Sequence[Rule] = CUSTOMER_RULES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Per group and rule: failing rows, all rows and the failure rate.

    One aggregation computes every rule's count per group; the result is then
    unpivoted, so each group yields one row per rule even when nothing failed.
    ``extra_aggs`` (aliased aggregate columns) ride along in the same
    aggregation and are kept after the group column.
    """
    checks = rule_checks(df, rules)
    aggs = [F.count(F.lit(1)).alias("total_rows"), *extra_aggs]
    aggs += [F.count_if(~ok).alias(f"_f{i}") for i, (_, ok) in enumerate(checks)]
    per_group = df.groupBy(group_col).agg(*aggs)
    extra_names = per_group.columns[2 : 2 + len(extra_aggs)]
    stack_args = ", ".join(f"'{r.failure}', `_f{i}`" for i, (r, _) in enumerate(checks))
    long = per_group.select(
        group_col,
        *extra_names,
        "total_rows",
        F.expr(f"stack({len(checks)}, {stack_args}) AS (failure_name, rows)"),
    )
    return long.select(
        group_col,
        *extra_names,
        "failure_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("rows") / F.col("total_rows")).cast("double").alias("failure_rate"),
    )


def failure_combination_counts(df: DataFrame, rules: Sequence[Rule] = CUSTOMER_RULES) -> DataFrame:
    """Rows per distinct reason string ('' for clean rows)."""
    reasons = failure_string(rule_checks(df, rules))
    return df.groupBy(reasons.alias("dq_failures")).agg(F.count(F.lit(1)).alias("rows"))


def category_distribution(good: DataFrame, category_col: str = "segment", key_col: str = "customer_id") -> DataFrame:
    """Rows and distinct keys per category value of the clean rows."""
    return good.groupBy(category_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key_col).alias("customers"),
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL rows, blank strings and exact distinct non-NULL values.

    One pass counts NULLs and blanks.  The distinct values of each column are
    counted on their own, so a task holds the values of one column at a time,
    not a row of all columns for each value.  From a columnar table each of
    these counts reads only its column.
    """
    none = F.lit(0).cast("bigint")
    counts, distinct = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        blanks = F.count_if(c.isNotNull() & is_blank(c)) if isinstance(f.dataType, T.StringType) else none
        counts += [F.count_if(c.isNull()).alias(f"n{i}"), blanks.alias(f"b{i}")]
        values = df.select(c.alias("value")).distinct().agg(F.count("value").alias("distinct_values"))
        distinct.append(values.select(F.lit(f.name).alias("column_name"), none.alias("nulls"), none.alias("blanks"), "distinct_values"))
    stack_args = ", ".join(f"'{f.name}', n{i}, b{i}, 0L" for i, f in enumerate(df.schema.fields))
    rows = df.agg(*counts).select(
        F.expr(f"stack({len(distinct)}, {stack_args}) AS (column_name, nulls, blanks, distinct_values)"))
    return reduce(DataFrame.unionByName, distinct, rows).groupBy("column_name").agg(
        *(F.sum(c).alias(c) for c in ("nulls", "blanks", "distinct_values")))


def approx_distinct_by_group(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group.

    Each task keeps one fixed-size sketch per group, so memory and shuffle do
    not grow with the number of values, whatever the skew.
    """
    return df.groupBy(group_col).agg(
        F.approx_count_distinct(value_col, rsd=rsd).cast("bigint").alias("approx_customers")
    )


def approx_quantiles(
    df: DataFrame, value_col: str, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) of a numeric column.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them, so it never sorts or gathers the column.
    """
    arr = F.percentile_approx(F.col(value_col), list(qs), accuracy).alias("vals")
    one = df.where(F.col(value_col).isNotNull()).agg(arr)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return one.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("v"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.v").cast(df.schema[value_col].dataType).alias(value_col)
    )


def rate_outliers(
    per_group: DataFrame, rate_col: str = "rate", threshold: float = 3.0
) -> DataFrame:
    """Add the z-score of ``rate_col`` over all groups and flag |z| > threshold.

    The mean and population standard deviation are one global aggregate; the
    two numbers are read back and applied as literals, so no row of the input
    ever meets another.
    """
    stats = per_group.agg(F.avg(rate_col).alias("m"), F.stddev_pop(rate_col).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if m is None or s is None or s == 0:
        z = F.lit(None).cast("double")
    else:
        z = ((F.col(rate_col) - F.lit(m)) / F.lit(s)).cast("double")
    return per_group.withColumn("z", z).withColumn(
        "outlier", F.col("z").isNotNull() & (F.abs(F.col("z")) > threshold)
    )


def rate_drift(
    per_step: DataFrame,
    series_col: str,
    order_cols: Sequence[str],
    rate_col: str = "failure_rate",
    trailing: int = 10,
    min_history: int = 5,
    min_spread: float = 0.01,
    threshold: float = 3.0,
) -> DataFrame:
    """Compare each step's rate with the trailing steps before it in the same series.

    For every row, the mean and population standard deviation of the rate
    over the previous ``trailing`` rows of its series (ordered by
    ``order_cols``) are added, with ``z = (rate - mean) / max(stddev,
    min_spread)``.  The spread floor makes a rate that jumps away from a flat
    history (for example from 0 % to 10 %) count as drift instead of giving
    an undefined score.  ``drift`` is true when at least ``min_history``
    earlier rows exist and ``z`` exceeds ``threshold``.

    The input is already one row per step and series (an aggregate), so the
    window's shuffle by series moves only those small rows.
    """
    w = Window.partitionBy(series_col).orderBy(*order_cols).rowsBetween(-trailing, -1)
    rate = F.col(rate_col)
    n = F.count(rate).over(w)
    mean = F.avg(rate).over(w)
    spread = F.stddev_pop(rate).over(w)
    out = per_step.withColumns(
        {
            "trailing_loads": n.cast("bigint"),
            "trailing_mean": mean.cast("double"),
            "trailing_stddev": spread.cast("double"),
        }
    )
    z = F.when(
        F.col("trailing_loads") >= min_history,
        (rate - F.col("trailing_mean")) / F.greatest(F.col("trailing_stddev"), F.lit(float(min_spread))),
    )
    out = out.withColumn("z", z.cast("double"))
    return out.withColumn("drift", F.coalesce(F.col("z") > F.lit(float(threshold)), F.lit(False)))

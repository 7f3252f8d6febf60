"""Row rules as Spark column expressions.

A rule is a name plus a boolean ``Column`` that is never NULL: NULL input
fails.  Rules read the column's type from the DataFrame schema while the plan
is built, so type strictness (an age stored as text is never "in range") costs
nothing per row.  Every rule is written as ``col IS NOT NULL AND test`` so the
clean side of a split can push its NULL tests down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.functions.text import EMAIL_PATTERN, blank_trim, is_blank, unicode_upper

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# The allowed customer segments.
CUSTOMER_SEGMENTS: tuple[str, ...] = ("RETAIL", "WHOLESALE", "ONLINE")
AGE_MIN = 18
AGE_MAX = 120


def _field(schema: T.StructType, name: str) -> T.StructField | None:
    for f in schema.fields:
        if f.name == name:
            return f
    return None


def _require_string(schema: T.StructType, name: str, kind: str) -> None:
    f = _field(schema, name)
    if f is not None and not isinstance(f.dataType, T.StringType):
        raise TypeError(
            f"rule '{kind}' needs a string column, but '{name}' is {f.dataType.simpleString()}"
        )


def present(schema: T.StructType, name: str) -> Column:
    """Value is not NULL and, for text, not empty or blank-only."""
    f = _field(schema, name)
    if f is None:
        return F.lit(False)
    c = F.col(name)
    if isinstance(f.dataType, T.StringType):
        return c.isNotNull() & ~is_blank(c)
    return c.isNotNull()


def matches(schema: T.StructType, name: str, pattern: str = EMAIL_PATTERN) -> Column:
    """Trimmed text fully matches ``pattern`` (a Java regular expression)."""
    if _field(schema, name) is None:
        return F.lit(False)
    _require_string(schema, name, "pattern")
    c = F.col(name)
    return c.isNotNull() & blank_trim(c).rlike(f"\\A(?:{pattern})\\z")


def int_range(schema: T.StructType, name: str, lo: int | None = AGE_MIN, hi: int | None = AGE_MAX) -> Column:
    """A whole number from ``lo`` to ``hi``; false for any non-integral column.  A missing limit doesn't bind."""
    f = _field(schema, name)
    if f is None or not isinstance(f.dataType, INTEGRAL_TYPES):
        return F.lit(False)
    c = F.col(name)
    in_range = c.isNotNull()
    if lo is not None:
        in_range &= c >= lo
    return in_range if hi is None else in_range & (c <= hi)


def allowed(schema: T.StructType, name: str, values: Sequence[str] = CUSTOMER_SEGMENTS) -> Column:
    """Upper-cased trimmed text is one of ``values``."""
    if _field(schema, name) is None:
        return F.lit(False)
    _require_string(schema, name, "allowed")
    c = F.col(name)
    return c.isNotNull() & unicode_upper(blank_trim(c)).isin(list(values))


@dataclass(frozen=True)
class Rule:
    """A named check on one column; ``failure`` names it in reject reasons."""

    failure: str
    column: str
    kind: str  # present | pattern | int_range | allowed
    pattern: str | None = None
    min_value: int | None = None
    max_value: int | None = None
    allowed_values: tuple[str, ...] = field(default_factory=tuple)

    def passes(self, schema: T.StructType) -> Column:
        if self.kind == "present":
            return present(schema, self.column)
        if self.kind == "pattern":
            return matches(schema, self.column, self.pattern or "")
        if self.kind == "int_range":
            return int_range(schema, self.column, self.min_value, self.max_value)
        if self.kind == "allowed":
            return allowed(schema, self.column, self.allowed_values)
        raise ValueError(f"unknown rule kind {self.kind!r}")


@dataclass(frozen=True)
class Condition:
    """A check of a user's own: any boolean column or SQL expression over the row.

    A row passes only where the condition is true, so an unknown one fails.
    """

    failure: str
    condition: Column | str

    def passes(self, schema: T.StructType) -> Column:
        condition = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(condition, F.lit(False))


# The four audited customer rules, in the order their failures are reported.
CUSTOMER_RULES: tuple[Rule, ...] = (
    Rule("customer_id_null", "customer_id", "present"),
    Rule("email_invalid", "email", "pattern", pattern=EMAIL_PATTERN),
    Rule("age_out_of_range", "age", "int_range", min_value=AGE_MIN, max_value=AGE_MAX),
    Rule("segment_unknown", "segment", "allowed", allowed_values=CUSTOMER_SEGMENTS),
)


def rules_from_table(config: DataFrame) -> tuple[Rule, ...]:
    """Build rules from a configuration table.

    Columns: ``column_name, check_kind, pattern, min_value, max_value,
    allowed_values, failure_name, position, enabled``.  Only enabled rows are
    used, ordered by ``position``.  A rule table is configuration, not data, so
    it is read to the driver while the plan is built.
    """
    enabled = config.where(F.col("enabled")).orderBy("position", "failure_name")
    rules = []
    for r in enabled.select(
        "column_name", "check_kind", "pattern", "min_value", "max_value",
        "allowed_values", "failure_name",
    ).collect():
        rules.append(
            Rule(
                failure=r["failure_name"],
                column=r["column_name"],
                kind=r["check_kind"],
                pattern=r["pattern"],
                min_value=r["min_value"],
                max_value=r["max_value"],
                allowed_values=tuple(r["allowed_values"] or ()),
            )
        )
    return tuple(rules)


# The untrimmed email check of the original flag job.  Java's \s is the six
# ASCII blanks and '$' also accepts one final line terminator.
FLAG_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[a-zA-Z]{2,}$"


def flag_terms(
    id_col: str = "customer_id",
    email_col: str = "email",
    age_col: str = "age",
    segment_col: str = "segment",
) -> dict[str, Column]:
    """The four terms of the three-valued pass flag, keyed by column role."""
    return {
        "customer_id": F.col(id_col).isNotNull(),
        "email": F.col(email_col).rlike(FLAG_EMAIL_PATTERN),
        "age": F.col(age_col).between(F.lit(AGE_MIN), F.lit(AGE_MAX)),
        "segment": F.upper(F.col(segment_col)).isin(list(CUSTOMER_SEGMENTS)),
    }


def pass_flag() -> Column:
    """Conjunction of the flag terms under SQL three-valued logic (may be NULL)."""
    t = flag_terms()
    return t["customer_id"] & t["email"] & t["age"] & t["segment"]


def lenient_keep() -> Column:
    """The older lenient filter: id and email present (blank counts), age 18-120."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("email").isNotNull()
        & F.col("age").isNotNull()
        & F.col("age").between(F.lit(AGE_MIN), F.lit(AGE_MAX))
    )

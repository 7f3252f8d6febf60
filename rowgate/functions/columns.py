"""Scalar column transforms used by the cleaning paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.rules import CUSTOMER_SEGMENTS
from rowgate.functions.text import blank_trim, unicode_upper


def normalize_category(
    col: Column, values: Sequence[str] = CUSTOMER_SEGMENTS, fallback: str = "UNKNOWN"
) -> Column:
    """Trimmed upper-case value when it is allowed, else ``fallback`` (also for NULL)."""
    v = unicode_upper(blank_trim(col))
    return F.when(col.isNotNull() & v.isin(list(values)), v).otherwise(F.lit(fallback))


def trimmed_upper(col: Column) -> Column:
    """Blank-trimmed, upper-cased text; NULL stays NULL."""
    return unicode_upper(blank_trim(col))


def uppercase(col: Column) -> Column:
    """Upper-case in place: no trim, no fallback, NULL stays NULL."""
    return unicode_upper(col)


def fill_missing(col: Column, default: str = "MISSING") -> Column:
    """NULL becomes ``default``; every present value, even '', is kept."""
    return F.coalesce(col, F.lit(default))

"""Validity intervals from dated records.

Records of one key are compared with their neighbours in time.  A key may hold
a large share of all records (a placeholder id, for example), so neighbours are
looked up within each day first; then only the few records of a day that can
have a neighbour on another day are brought together by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, group: Sequence[str], at: str, value: Column, name: str, ahead: bool = False) -> DataFrame:
    """Add ``value`` of the record just before (or ``ahead``: just after) each one of its group; NULL at the end.

    ``(*group, at)`` must be unique, and ``value`` must not be NULL.
    """
    return df.withColumn(name, (F.lead if ahead else F.lag)(value).over(Window.partitionBy(*group).orderBy(at)))


def versions(records: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """``(key, *values, valid_from, valid_to, is_current)`` of each time that ``values`` changed.

    ``records`` has one row for each key and time; those without a key or time
    are left out.  A record that only repeats the one before starts no version.
    """
    repeats = F.col("_before").eqNullSafe(F.col("_value"))
    rows = records.select(key, at, F.struct(*values).alias("_value"), F.to_date(at).alias("_day")).dropna(subset=[key, at])

    day = (key, "_day")
    rows = with_neighbour(rows, day, at, F.col("_value"), "_before").where(~repeats)
    rows = with_neighbour(rows, day, at, F.col(at), "_next", ahead=True)
    # The first record of a day may repeat the day before, whose last version then ends with the second one.
    third = F.lag(at, 2).over(Window.partitionBy(*day).orderBy(at)).isNotNull()
    rows = rows.select(key, at, "_value", "_next", F.col("_before").isNull().alias("_first"),
                       F.when(third & F.col("_next").isNotNull(), F.col("_day")).alias("_inside"))

    across = (key, "_inside")  # NULL for the records that may have a neighbour on another day
    rows = with_neighbour(rows, across, at, F.col("_value"), "_before").where(~(F.col("_first") & repeats))
    rows = with_neighbour(rows, across, at, F.col(at), "_later", ahead=True).withColumn("valid_to", F.coalesce("_next", "_later"))
    return rows.select(key, "_value.*", F.col(at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))

"""Global positions of rows in a sort order, without gathering any key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.columns import free_name
from rowgate.workspace import cut_lineage


def number_in_order(rows: DataFrame, *order: str, column: str = "at") -> DataFrame:
    """Checkpointed ``rows`` with their 0-based position, ascending by ``order`` with nulls first.

    Spark range-partitions and sorts the rows, so a frequent key spreads over
    tasks as long as the rest of ``order`` tells its rows apart.  Only one
    count for each partition is added up in one place.
    """
    place = free_name(rows, "row_place")
    # Splitting a key's equal rows needs something that differs: their place in the input.
    spread = rows.withColumn(place, F.monotonically_increasing_id())
    order = [*order, place]
    placed = cut_lineage(
        spread.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftright(place, 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", (before - F.shiftleft("part", 33)).alias("shift"))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        column, F.col(place) + F.col("shift")).drop(place, "part", "shift")

"""Table sinks: overwrite, append, backup twin and per-partition replace.

Every sink is one Spark write; nothing passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


VERSION_MARK = "--"  # between a table's folder name and the version that replace_table wrote


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a table's contents (creating it if needed); reruns leave the same rows.

    A table that ``replace_table`` has moved is replaced in that way again,
    since its first folder is still taken.
    """
    spark = df.sparkSession
    if not partition_by and spark.catalog.tableExists(name) and VERSION_MARK in _location(spark, name).rpartition("/")[2]:
        replace_table(df, name)
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def _location(spark: SparkSession, name: str) -> str:
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return found["data_type"].rstrip("/")


def replace_table(df: DataFrame, name: str) -> None:
    """Replace the rows of an unpartitioned Parquet table so that readers always find one whole version.

    The rows go to a new folder beside the table's current one, and only when
    all of them are stored does the catalog switch the name to it, in one step.
    A write that fails raises, and the name still stands for the old version.
    ``df`` may read the table that it replaces.  A missing table is created.

    Old versions and what failed writes leave stay in their folders, since
    somebody may still be reading them.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.saveAsTable(name)
        return
    table = spark.read.table(name)
    if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{name} has the columns {table.schema.simpleString()}, the new rows {df.schema.simpleString()}")
    folder, _, current = _location(spark, name).rpartition("/")
    version = f"{folder}/{current.partition(VERSION_MARK)[0]}{VERSION_MARK}{uuid.uuid4().hex}"
    df.write.parquet(version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> None:
    """Add rows to a table, creating it on first use.  No deduplication."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def backup_table(spark: SparkSession, df: DataFrame, name: str, suffix: str = "_bkp") -> str:
    """Overwrite ``name`` and then its backup twin with the same new rows.

    The twin is filled from the freshly written primary, so both hold exactly
    the same rows; the previous version is not kept.  Errors propagate.
    Returns the twin's name.
    """
    overwrite_table(df, name)
    twin = backup_name(name, suffix)
    overwrite_table(spark.read.table(name), twin)
    return twin


def backup_name(name: str, suffix: str = "_bkp") -> str:
    """Name of the backup twin: the last name part gets ``suffix``."""
    if name.endswith("`"):
        return name[:-1] + suffix + "`"
    return name + suffix


def replace_partitions(
    spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str], covered: DataFrame | None = None
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    The first write creates the table; later writes use dynamic partition
    overwrite, so rerunning a subset of partitions replaces exactly those and
    leaves the others untouched.  ``covered`` lists the values of a single
    partition column that are being rewritten; those without rows in ``df``
    lose their old partition.
    """
    # The write runs in the session of ``df`` (a stream's micro-batch has its own).
    session = df.sparkSession
    if not session.catalog.tableExists(name):
        overwrite_table(df, name, partition_by)
        return
    cols = session.read.table(name).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = session.conf.get(key, None)
    session.conf.set(key, "dynamic")
    try:
        df.select(*cols).write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            session.conf.unset(key)
        else:
            session.conf.set(key, previous)
    if covered is not None:
        (column,) = partition_by
        emptied = covered.select(column).distinct().join(df.select(column).distinct(), column, "left_anti")
        for row in emptied.toLocalIterator():
            session.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column} = {row[0]!r})")

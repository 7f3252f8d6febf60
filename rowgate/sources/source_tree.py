"""A Spark data source that lists a folder of source files as a listing table.

Spark's ``binaryFile`` source skips names starting with ``_`` or ``.`` (so
``__init__.py`` is never seen) and skips empty files.  This source sees every
regular file.  The driver only lists names; the files are read by the tasks,
``filesPerPartition`` files per task, so the folder must be on storage every
executor can read.

Rows have the listing-table schema ``path, modified_at, length, content``
with ``path`` relative to the loaded folder, so its first segment is the
top-level folder (``src``, ``notebooks``, ...).

Usage::

    register_source_tree(spark)
    listing = spark.read.format("source_tree").load("/repos/jobs")
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTING_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content binary"


class _Files(InputPartition):
    def __init__(self, names: list[str]):
        self.names = names


class _SourceTreeReader(DataSourceReader):
    def __init__(self, root: str, files_per_partition: int):
        self.root = root
        self.files_per_partition = files_per_partition

    def partitions(self):
        names = []
        for folder, dirs, files in os.walk(self.root):
            dirs.sort()
            for f in sorted(files):
                full = os.path.join(folder, f)
                if os.path.isfile(full):
                    names.append(os.path.relpath(full, self.root).replace(os.sep, "/"))
        step = self.files_per_partition
        return [_Files(names[i:i + step]) for i in range(0, len(names), step)] or [_Files([])]

    def read(self, partition):
        for name in partition.names:
            full = os.path.join(self.root, name)
            st = os.stat(full)
            with open(full, "rb") as fh:
                content = fh.read()
            modified = datetime.fromtimestamp(st.st_mtime, tz=timezone.utc).replace(tzinfo=None)
            yield (name, modified, len(content), content)


class SourceTreeDataSource(DataSource):
    """``spark.read.format("source_tree").load(folder)``: every file under ``folder``."""

    @classmethod
    def name(cls) -> str:
        return "source_tree"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        root = self.options.get("path")
        if not root:
            raise ValueError("source_tree needs a folder path")
        return _SourceTreeReader(root, int(self.options.get("filesPerPartition", "256")))


def register_source_tree(spark: SparkSession) -> None:
    spark.dataSource.register(SourceTreeDataSource)


def read_source_tree(spark: SparkSession, folder: str, files_per_partition: int = 256) -> DataFrame:
    """The listing table of every file under ``folder``."""
    register_source_tree(spark)
    return (
        spark.read.format("source_tree")
        .option("filesPerPartition", str(files_per_partition))
        .load(folder)
    )

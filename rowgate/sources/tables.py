"""Table sources: catalog tables by name, Parquet tables in a folder, namespaces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


@dataclass(frozen=True)
class Namespace:
    """An environment: a ``catalog.schema`` pair that qualifies every table name.

    Two environments never share a table because every name is qualified.
    """

    catalog: str = "spark_catalog"
    schema: str = "demo"

    @property
    def name(self) -> str:
        return f"{_quote(self.catalog)}.{_quote(self.schema)}"

    def table(self, table: str) -> str:
        """The fully qualified, quoted name of ``table`` in this namespace."""
        return f"{self.name}.{_quote(table)}"

    def create(self, spark: SparkSession) -> "Namespace":
        """Create the namespace if it does not exist yet."""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")
        return self


def read_table(spark: SparkSession, name: str, *_ignored_run_args) -> DataFrame:
    """Read a whole catalog table by name as a batch DataFrame.

    Extra positional run arguments (a run date, a debug switch, a retry count)
    are accepted for call compatibility and do not change the rows.
    """
    return spark.read.table(name)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

"""Landing CSV exports: text scans, typed loads with bad-record routing, and reports.

The input is a table of landed CSV lines ``(file_path, line_no, line)``.
Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame or
runs a job into a fresh namespace and reads its tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.sinks.tables import overwrite_table, replace_partitions
from rowgate.sources import csv_text as C
from rowgate.sources.tables import Namespace, read_parquet_table
from rowgate.workspace import cut_lineage, run_namespace

SILVER = "customers_silver"
BRONZE = "customers_bronze"
BAD_RECORDS = "customers_bad_records"
#: Partitions of the tables that hold rows by their file.
FILE_GROUPS = 32


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "customer_csv_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV as text columns, one row per non-empty data line."""
    return C.scan_csv_lines(csv_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV with each column's type inferred from all of its values."""
    return C.scan_csv_lines_inferred(csv_lines(spark, data_dir))


def run_csv_ingest(spark: SparkSession, lines: DataFrame, ns: Namespace) -> str:
    """Overwrite silver with the CSV rows as text, without validation."""
    ns.create(spark)
    name = ns.table(SILVER)
    overwrite_table(C.scan_csv_lines(lines), name)
    return name


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed CSV straight into silver and return what silver holds."""
    name = run_csv_ingest(spark, csv_lines(spark, data_dir), run_namespace("csvingest"))
    return spark.read.table(name)


def replace_files(spark: SparkSession, rows: DataFrame, name: str, column: str, files: DataFrame) -> None:
    """Store ``rows`` in place of what the table holds of the same ``files``; other files' rows stay.

    ``column`` names the file of a row, in ``files`` too.  The table is partitioned
    by groups of files, so their number doesn't grow with that of the files.
    Only groups that get a file are written again.
    """
    group = F.pmod(F.xxhash64(column), F.lit(FILE_GROUPS)).cast("int")
    rows, groups = rows.withColumn("file_group", group), files.select(group.alias("file_group")).distinct()
    if spark.catalog.tableExists(name):
        delivered = files.select(F.col(column).alias("_file")).distinct()
        stored = spark.read.table(name).join(F.broadcast(groups), "file_group", "left_semi")
        kept = stored.join(delivered, stored[column].eqNullSafe(delivered["_file"]), "left_anti")
        rows = rows.unionByName(cut_lineage(kept))
    replace_partitions(spark, rows.hint("rebalance", F.col("file_group")), name, ["file_group"], groups)


def run_csv_bronze_load(spark: SparkSession, lines: DataFrame, ns: Namespace) -> tuple[str, str]:
    """Write good lines, typed, to bronze and bad lines with reasons to a bad-records table.

    Lines of a file delivered again replace the earlier ones; other files stay.

    The classification is checkpointed once so both writes read the same
    result and no good line is lost or written twice.
    """
    ns.create(spark)
    classified = cut_lineage(C.classify_lines(lines))
    good = classified.where(F.col("status") == "good").select(
        *C.CUSTOMER_CSV_COLUMNS, F.col("file_path").alias("source_file"), "line_no"
    )
    bad = classified.where(F.col("status") == "bad").select("file_path", "line_no", "reason", "raw_line")
    files = classified.select("file_path").distinct()
    replace_files(spark, good, ns.table(BRONZE), "source_file", files.withColumnRenamed("file_path", "source_file"))
    replace_files(spark, bad, ns.table(BAD_RECORDS), "file_path", files)
    return ns.table(BRONZE), ns.table(BAD_RECORDS)


def csv_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land CSV into typed bronze and bad records; return every data line's outcome from the tables."""
    bronze_name, bad_name = run_csv_bronze_load(spark, csv_lines(spark, data_dir), run_namespace("csvload"))
    good = spark.read.table(bronze_name).select(
        F.col("source_file").alias("file_path"), "line_no",
        F.lit("good").alias("status"), F.lit(None).cast("string").alias("reason"),
        *C.CUSTOMER_CSV_COLUMNS, F.lit(None).cast("string").alias("raw_line"),
    )
    bad = spark.read.table(bad_name).select(
        "file_path", "line_no", F.lit("bad").alias("status"), "reason",
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("int").alias("age"), F.lit(None).cast("string").alias("segment"), "raw_line",
    )
    return good.unionByName(bad)


def csv_bad_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines per landed file, for sending bad exports back."""
    return C.bad_line_counts(C.classify_lines(csv_lines(spark, data_dir)))

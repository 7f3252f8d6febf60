"""Customer rows that leave production: rejected rows for their producers, masked tables for developers."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.rules import matches
from rowgate.functions.text import is_blank
from rowgate.operators import validate as V
from rowgate.plans.customer_jobs import BRONZE, SILVER
from rowgate.plans.customer_rules import bronze
from rowgate.sinks.tables import overwrite_table
from rowgate.sources.tables import Namespace, read_parquet_table
from rowgate.workspace import run_namespace, scratch_path

RETURNED = ("record_id bigint, customer_id string, email string, age int, segment string, dq_failures string, "
            "source_file string")
#: Double quotes are doubled; an empty field is NULL without quotes and an empty text with them; blanks and line ends stay.
CSV_FORM = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_returns(raw: DataFrame, folder: str) -> None:
    """Write the rejected rows of each landing file as CSV files in a subfolder of ``folder`` named for it.

    Rows of one landing file are brought together first, so that it gets few
    files; Spark splits a very large one over several tasks.
    """
    _, bad = V.split_valid_invalid(raw)
    columns = [part.split()[0] for part in RETURNED.split(", ")]
    rows = bad.select(*columns).hint("rebalance", "source_file")
    rows.write.partitionBy("source_file").options(**CSV_FORM, nullValue="", emptyValue='""').csv(folder)


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all files that ``write_returns`` wrote; a file in another form is an error."""
    missing = uuid.uuid4().hex  # what Spark's reader puts for a field without quotes before it makes that NULL
    return spark.read.schema(RETURNED).options(
        **CSV_FORM, nullValue=missing, emptyValue="", multiLine=True, mode="FAILFAST", maxCharsPerColumn=-1).csv(folder)


def quarantine_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected rows as their producers find them in the CSV files returned to them."""
    folder = scratch_path(spark, "returns")
    write_returns(bronze(spark, data_dir), folder)
    return read_returns(spark, folder).select("source_file", "record_id", "customer_id", "email", "age", "segment", "dq_failures")


def masked(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with invented ids and emails: equal ones stay equal, valid emails valid and invalid ones invalid.

    Missing and blank values stay.  The key stands in the query plan, so keep
    plans and event logs of this job as safe as the key.
    """
    def invented(column: str) -> Column:
        return F.sha2(F.concat_ws("\n", F.sha2(F.lit(f"{column}\n{key}").cast("binary"), 256), F.col(column)), 256)

    def replaced(column: str, new: Column) -> Column:
        return F.when(F.col(column).isNull() | is_blank(F.col(column)), F.col(column)).otherwise(new)

    email = invented("email")
    return rows.withColumns({
        "customer_id": replaced("customer_id", F.concat(F.lit("C"), invented("customer_id"))),
        "email": replaced("email", F.when(matches(rows.schema, "email"), F.concat(email, F.lit("@masked.example"))).otherwise(email)),
    })


def run_masked_copy(raw: DataFrame, clean: DataFrame, key: str, dev: Namespace) -> None:
    """Fill the raw and the clean table of the namespace ``dev`` with masked rows."""
    if not key:
        raise ValueError("masking needs a secret key")
    dev.create(raw.sparkSession)
    overwrite_table(masked(raw, key), dev.table(BRONZE))
    overwrite_table(masked(clean, key), dev.table(SILVER))


def masked_dev_copy_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The masked rows of both development tables; without a ``key``, one is drawn for this run and forgotten."""
    dev = run_namespace("dev")
    run_masked_copy(bronze(spark, data_dir), read_parquet_table(spark, data_dir, "customers_silver_prior"),
                    key or secrets.token_hex(32), dev)
    values = ["customer_id", "email", "age", "segment", "updated_at"]
    return spark.read.table(dev.table(BRONZE)).select(F.lit("bronze").alias("layer"), "record_id", *values).unionByName(
        spark.read.table(dev.table(SILVER)).select(F.lit("silver").alias("layer"), F.lit(None).cast("long").alias("record_id"), *values))

"""The command-line jobs: validation of a namespace's bronze table and an audit of a folder."""

import json
import os
import tempfile

import pytest

from rowgate.cli import main
from rowgate.plans.customer_jobs import BRONZE
from rowgate.plans.customer_rules import AUDITED_OK_SQL
from rowgate.sinks.tables import overwrite_table
from rowgate.sources.tables import Namespace
from rowgate.workspace import run_namespace, scratch_path
from tests.compare import duckdb_rows


def _json_lines(text):
    return [json.loads(line) for line in text.splitlines() if line.strip()]


def test_validate_writes_layers_and_prints_counts(spark, odd, capsys):
    ns = run_namespace("cli").create(spark)
    overwrite_table(spark.read.parquet(os.path.join(odd, "customers_bronze.parquet")), ns.table(BRONZE))
    assert main(["validate", "--catalog", ns.catalog, "--schema", ns.schema]) == 0
    got = {r["layer"]: r["rows"] for r in _json_lines(capsys.readouterr().out)}
    want = duckdb_rows(
        f"SELECT count_if({AUDITED_OK_SQL}) AS s, count_if(NOT {AUDITED_OK_SQL}) AS q FROM customers_bronze", odd
    )
    assert got == {"silver": int(want.s[0]), "quarantine": int(want.q[0])}

    assert main(["layers", "--catalog", ns.catalog, "--schema", ns.schema]) == 0
    again = {r["layer"]: r["rows"] for r in _json_lines(capsys.readouterr().out)}
    assert again == got


def test_validate_lenient_reports_input_rows(spark, odd, capsys):
    ns = run_namespace("clilenient").create(spark)
    overwrite_table(spark.read.parquet(os.path.join(odd, "customers_bronze.parquet")), ns.table(BRONZE))
    assert main(["validate", "--catalog", ns.catalog, "--schema", ns.schema, "--profile", "lenient"]) == 0
    n = duckdb_rows("SELECT count(*) AS n FROM customers_bronze", odd).n[0]
    assert _json_lines(capsys.readouterr().out) == [{"input_rows": int(n)}]


# Made-up job files for the test.
FILES = {
    "src/jobs/__init__.py": b"rows = df.collect()\n",
    "src/jobs/load.py": b"df = spark.read.csv('/mnt/raw/x.csv', inferSchema=True)\n",
    "notebooks/nb.py": b"display(df)\n",
    "scripts/other.py": b"df.collect()\n",
}


def test_audit_of_a_folder_writes_issue_records(spark, sf0001, capsys):
    root = tempfile.mkdtemp(prefix="rowgate-cli-")
    for rel, content in FILES.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
    out = scratch_path(spark, "cli-audit")
    rules = os.path.join(sf0001, "audit_rules.parquet")
    assert main(["audit", "--source-dir", root, "--rules", rules, "--out", out]) == 0
    assert capsys.readouterr().err.startswith("4 findings")
    issues = spark.read.json(out).select("ruleId", "primaryLocation.filePath", "primaryLocation.textRange.startLine")
    got = sorted(tuple(r) for r in issues.collect())
    assert got == [
        ("pyspark:S001", "src/jobs/__init__.py", 1),
        ("pyspark:S002", "src/jobs/load.py", 1),
        ("pyspark:S003", "notebooks/nb.py", 1),
        ("pyspark:S004", "src/jobs/load.py", 1),
    ]
    with pytest.raises(Exception):
        main(["audit", "--source-dir", root, "--rules", rules, "--out", out])


def test_namespace_is_quoted(spark):
    assert Namespace("spark_catalog", "a-b").table("t") == "`spark_catalog`.`a-b`.`t`"

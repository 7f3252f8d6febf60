"""Command-line entry point for the batch jobs, for ``spark-submit`` or ``python -m rowgate``.

Subcommands:

``validate``
    Read the bronze table of a namespace, validate it with a profile
    (``audited`` by default, ``flag`` or ``lenient``), write silver and
    quarantine (or silver and its backup), and print the layer counts as
    JSON lines.
``layers``
    Print the silver and quarantine row counts of a namespace.
``audit``
    Audit the job code of a folder (or of a listing table) and write the
    findings as JSON issue records; the total goes to standard error and
    findings never fail the run.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
catalog and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
cluster configures.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowgate.operators import code_audit as A
from rowgate.plans import customer_jobs as J
from rowgate.plans.code_audit import export_findings
from rowgate.sources.source_tree import read_source_tree
from rowgate.sources.tables import Namespace


def _print_rows(df: DataFrame) -> None:
    """Print a small report (a few rows) as JSON lines."""
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    ns = Namespace(args.catalog, args.schema)
    raw = spark.read.table(args.bronze or ns.table(J.BRONZE))
    if args.profile == "lenient":
        n = J.run_lenient_job(spark, raw, ns)
        print(json.dumps({"input_rows": n}))
        return 0
    run = J.run_flag_job if args.profile == "flag" else J.run_audited_job
    result = run(spark, raw, ns)
    _print_rows(J.layer_counts_of(spark, result))
    return 0


def _layers(spark: SparkSession, args: argparse.Namespace) -> int:
    ns = Namespace(args.catalog, args.schema)
    _print_rows(J.layer_counts_of(spark, J.JobResult(ns.table(J.SILVER), ns.table(J.QUARANTINE))))
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.source_dir:
        files = read_source_tree(spark, args.source_dir)
    else:
        files = spark.read.table(args.listing_table)
    rules = spark.read.parquet(args.rules) if args.rules.endswith(".parquet") else spark.read.table(args.rules)
    roots = [r for r in args.roots.split(",") if r]
    export = export_findings(files, rules, args.out, roots)
    print(f"{export.total} findings written to {export.path}", file=sys.stderr)
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rowgate", description="Validate customer tables and audit PySpark job code.")
    sub = p.add_subparsers(dest="command", required=True)

    v = sub.add_parser("validate", help="validate bronze into silver and quarantine")
    v.add_argument("--catalog", default="spark_catalog")
    v.add_argument("--schema", default="demo")
    v.add_argument("--bronze", help="bronze table name (default: the namespace's customers_bronze)")
    v.add_argument("--profile", choices=["audited", "flag", "lenient"], default="audited")
    v.set_defaults(run=_validate)

    layers = sub.add_parser("layers", help="row counts of silver and quarantine")
    layers.add_argument("--catalog", default="spark_catalog")
    layers.add_argument("--schema", default="demo")
    layers.set_defaults(run=_layers)

    a = sub.add_parser("audit", help="audit PySpark job code for anti-patterns")
    src = a.add_mutually_exclusive_group(required=True)
    src.add_argument("--source-dir", help="folder of job code, read by the tasks (shared storage on a cluster)")
    src.add_argument("--listing-table", help="table of (path, modified_at, length, content)")
    a.add_argument("--rules", required=True, help="rule lookup: a table name or a .parquet path")
    a.add_argument("--roots", default=",".join(A.DEFAULT_ROOTS), help="comma-separated top-level folders")
    a.add_argument("--out", required=True, help="output folder for the JSON issue records")
    a.set_defaults(run=_audit)
    return p


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rowgate-{args.command}").getOrCreate()
    return args.run(spark, args)

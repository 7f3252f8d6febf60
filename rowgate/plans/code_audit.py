"""Code-audit queries and jobs over a repository listing table.

The listing is a table ``(path, modified_at, length, content)`` as a binary
file listing gives it.  Each ``(spark, data_dir)`` function reads the
``source_files`` and ``audit_rules`` tables of ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import code_audit as A
from rowgate.operators.code_copies import copied_functions, functions_of
from rowgate.sinks.tables import overwrite_table, replace_table
from rowgate.sources.source_tree import read_source_tree
from rowgate.sources.tables import Namespace, read_parquet_table
from rowgate.workspace import cut_lineage, run_namespace, scratch_path

FINDING_COLUMNS = ["path", "line", "rule_id", "severity", "type", "effort_minutes", "message", "engine_id"]


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "source_files")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "audit_rules")


def findings_of(files: DataFrame, rules: DataFrame, roots: Sequence[str] = A.DEFAULT_ROOTS) -> DataFrame:
    """All findings of the scanned files with rule details, plus visit-order keys."""
    hits = A.rule_hits(A.code_facts(A.scan_sources(files, roots)))
    return A.attach_rules(hits, rules)


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python files under the default roots, decoded as text."""
    return A.scan_sources(_listing(spark, data_dir))


def code_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call, keyword and text-constant facts of every scanned file, in visit order."""
    return A.code_facts(A.scan_sources(_listing(spark, data_dir)))


def _rule_rows(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    hits = A.rule_hits(code_facts(spark, data_dir))
    return hits.where(F.col("rule_id") == rule)


def audit_driver_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule S001: method calls named collect or toPandas."""
    return _rule_rows(spark, data_dir, A.RULE_S001).select("path", "line")


def audit_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule S002: calls passing inferSchema=True as a keyword literal."""
    return _rule_rows(spark, data_dir, A.RULE_S002).select("path", "line")


def audit_display_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule S003: calls to the bare name display."""
    return _rule_rows(spark, data_dir, A.RULE_S003).select("path", "line")


def audit_mount_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule S004: text constants starting with /mnt/."""
    return _rule_rows(spark, data_dir, A.RULE_S004).select("path", "line")


def audit_repeated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule S005: the third and later method calls named count in a file."""
    return _rule_rows(spark, data_dir, A.RULE_S005).select("path", "line", F.col("name_ord").alias("ord"))


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings of the five rules with severity, type, effort and message."""
    return findings_of(_listing(spark, data_dir), _rules(spark, data_dir)).select(*FINDING_COLUMNS)


def audit_unparsable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned files that could not be decoded or parsed."""
    scanned = A.scan_sources(_listing(spark, data_dir))
    return A.unparsable_files(scanned, A.code_facts(scanned))


def audit_summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings and distinct files per rule of the lookup."""
    return A.summary_by_rule(audit_findings(spark, data_dir), _rules(spark, data_dir))


def audit_top_files(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The files with the most findings."""
    return A.top_files(audit_findings(spark, data_dir), k)


@dataclass(frozen=True)
class AuditExport:
    path: str
    total: int


def export_findings(
    files: DataFrame, rules: DataFrame, out_path: str, roots: Sequence[str] = A.DEFAULT_ROOTS
) -> AuditExport:
    """Write all findings as JSON issue records in export order and count them.

    Export order is the order of ``roots``, then path, then visit order in
    the file; a global sort writes it across ordered output files.  The total
    is observed during the write, and findings never fail the job.
    ``out_path`` must not exist yet; an existing folder is never replaced.
    """
    f = cut_lineage(findings_of(files, rules, roots))  # sorting reads its input twice, and parsing is costly
    root_rank = F.array_position(F.array(*[F.lit(r) for r in roots]), F.substring_index("path", "/", 1))
    ordered = f.orderBy(root_rank, F.col("path"), F.col("ord"), F.col("seq"))
    obs = Observation("audit_total")
    A.issue_records(ordered).observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").json(out_path)
    return AuditExport(out_path, int(obs.get["n"]))


ISSUE_SCHEMA = (
    "engineId string, ruleId string, effortMinutes int, severity string, type string, "
    "primaryLocation struct<message:string,filePath:string,textRange:struct<startLine:int>>"
)


def code_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all findings of the default roots as issue records and read the export back."""
    export = export_findings(_listing(spark, data_dir), _rules(spark, data_dir), scratch_path(spark, "audit-export"))
    return spark.read.schema(ISSUE_SCHEMA).json(export.path)


AUDIT_STATE = "audit_state"
AUDIT_FINDINGS = "audit_findings"
DEFAULT_AUDIT_START = datetime(2025, 7, 1)


def run_incremental_audit(
    spark: SparkSession,
    files: DataFrame,
    rules: DataFrame,
    ns: Namespace,
    start: datetime | None = None,
    roots: Sequence[str] = A.DEFAULT_ROOTS,
) -> DataFrame:
    """Re-audit files changed since the last high-water mark.

    The start is ``start`` when given, else the mark stored by the previous
    run; without either, all files are audited.  Earlier findings of re-audited files are replaced
    in the findings table, and the largest ``modified_at`` seen becomes the
    next start.  Returns the new findings.
    """
    ns.create(spark)
    state, table = ns.table(AUDIT_STATE), ns.table(AUDIT_FINDINGS)
    if start is None:
        if spark.catalog.tableExists(state):
            mark = spark.read.table(state).agg(F.max("next_start").alias("m")).first()["m"]
            if mark is not None:
                start = mark
    changed = files if start is None else files.where(F.col("modified_at") >= F.lit(start).cast("timestamp_ntz"))
    fresh = cut_lineage(findings_of(changed, rules, roots).select(*FINDING_COLUMNS))
    if spark.catalog.tableExists(table):
        redone = A.scan_sources(changed, roots).select("path")
        kept = spark.read.table(table).join(redone, "path", "left_anti")
        replace_table(kept.unionByName(fresh).select(*FINDING_COLUMNS), table)
    else:
        overwrite_table(fresh, table)
    overwrite_table(files.agg(F.max("modified_at").alias("next_start")), state)
    return fresh


def audit_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files modified since 2025-07-01 and store the next high-water mark."""
    return run_incremental_audit(
        spark, _listing(spark, data_dir), _rules(spark, data_dir), run_namespace("audit"), DEFAULT_AUDIT_START
    )


OWN_CHECKS = (
    A.OwnCheck("own:U001", "MAJOR", "kind = 'method' AND name = 'show'"),
    A.OwnCheck("own:U002", "CRITICAL", "kind = 'string' AND contains(value, '/mnt/') AND NOT startswith(value, '/mnt/')"),
)


def run_custom_checks(
    spark: SparkSession, files: DataFrame, rules: DataFrame, ns: Namespace, checks: Sequence[A.OwnCheck] = OWN_CHECKS
) -> str:
    """Write the findings of the shipped rules and of own checks to one table.

    Each file is parsed once for both.  Own checks may not take the id of a
    shipped rule.
    """
    taken = {A.RULE_S001, A.RULE_S002, A.RULE_S003, A.RULE_S004, A.RULE_S005} & {c.rule_id for c in checks}
    if taken:
        raise ValueError(f"these ids belong to shipped rules: {', '.join(sorted(taken))}")
    name = ns.create(spark).table(AUDIT_FINDINGS)
    facts = cut_lineage(A.code_facts(A.scan_sources(files)))
    own = A.own_hits(facts, checks).withColumn("type", A.issue_type(F.col("severity")))
    columns = ["path", "line", "rule_id", "severity", "type"]
    overwrite_table(A.attach_rules(A.rule_hits(facts), rules).select(*columns).unionByName(own.select(*columns)), name)
    return name


def custom_code_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the five shipped rules and of two own checks, from the table that holds them."""
    return spark.read.table(run_custom_checks(
        spark, _listing(spark, data_dir), _rules(spark, data_dir), run_namespace("ownchecks")))


def table_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables feed which, by the job files that read the one and write the other."""
    return A.table_lineage(A.code_facts(A.scan_sources(_listing(spark, data_dir)), arguments=True))


def duplicate_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functions of the job files that exist more than once, to be merged into a shared one."""
    return copied_functions(cut_lineage(functions_of(A.scan_sources(_listing(spark, data_dir)))))


def scan_source_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length, text)`` of every Python file at any depth below ``folder``, hidden and empty ones included."""
    files = read_source_tree(spark, folder).where(F.col("path").endswith(".py"))
    return files.select("path", "length", A.source_text(F.col("content")).alias("text"))

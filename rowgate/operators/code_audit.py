"""Audit a table of source files for PySpark anti-patterns.

The work is split in two:

1. **Facts.**  Executors decode each file, parse it with the standard
   ``ast`` module and walk the tree once in pre-order, emitting one small
   fact row per call, call keyword and text constant (plus one row with the
   file's parse status).  Python runs only here, batched through Arrow.
2. **Rules.**  Every check is then a plain Spark filter over the facts.
   One projection assigns the rule id, so all rules share a single parse.

The walk visits a node before its children and children in the grammar's
field order, which is the order the findings are reported in.  Each call
fact carries its 1-based position among same-named calls of its file, so
"the third and later ``count`` call" needs no window or shuffle.
"""

from __future__ import annotations

import ast
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.joins import broadcast_if_small

DEFAULT_ROOTS: tuple[str, ...] = ("src", "notebooks")

FACT_SCHEMA = (
    "path string, ord int, seq int, kind string, name string, "
    "value string, value_type string, line int, name_ord int"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("ord", pa.int32()),
        ("seq", pa.int32()),
        ("kind", pa.string()),
        ("name", pa.string()),
        ("value", pa.string()),
        ("value_type", pa.string()),
        ("line", pa.int32()),
        ("name_ord", pa.int32()),
    ]
)
_FLUSH_ROWS = 20_000

# Fact kinds.
FILE = "file"            # name: 'ok' or 'syntax_error'
METHOD_CALL = "method"   # name: attribute called, e.g. df.collect()
FUNCTION_CALL = "function"  # name: bare name called, e.g. display(df)
KEYWORD = "keyword"      # name: keyword; value/value_type: literal value and its type
STRING = "string"        # value: text constant (docstrings and f-string pieces included)
ARGUMENT = "argument"    # name: method called; value: a text constant among its positional arguments, name_ord: its place


def scan_sources(files: DataFrame, roots: Sequence[str] = DEFAULT_ROOTS) -> DataFrame:
    """Python files under the audit roots, decoded as text.

    Keeps rows whose path ends in '.py' (case-sensitive) and whose first
    path segment is a root; every file name is seen, including ``__init__.py``
    and names starting with '_' or '.'.  ``text`` is the UTF-8 content with
    CRLF and lone CR turned into LF, or NULL when the bytes are not valid
    UTF-8.  Only ``path`` and ``content`` are read from the listing.
    """
    root = F.substring_index(F.col("path"), "/", 1)
    return files.where(F.col("path").endswith(".py") & root.isin(list(roots))).select(
        "path", root.alias("root"), source_text(F.col("content")).alias("text")
    )


def source_text(content: Column) -> Column:
    """Bytes as UTF-8 text with LF line ends, or NULL where they are none."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), F.regexp_replace(raw, "\\r\\n?", F.lit("\n")))


def _text_arguments(call: ast.Call) -> Iterator[tuple[int, str]]:
    """Place and value of the text constants among a call's positional arguments, as far as UTF-8 can store them."""
    for place, arg in enumerate(call.args, start=1):
        if isinstance(arg, ast.Starred):
            return
        if isinstance(arg, ast.Constant) and isinstance(arg.value, str) and _storable(arg.value) == arg.value:
            yield place, arg.value


def _file_facts(path: str, text: str | None, arguments: bool = False) -> Iterator[tuple]:
    if text is None:
        return
    if text.startswith("\ufeff"):
        yield (path, 0, 0, FILE, "syntax_error", None, None, None, None)
        return
    try:
        tree = ast.parse(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        yield (path, 0, 0, FILE, "syntax_error", None, None, None, None)
        return
    yield (path, 0, 0, FILE, "ok", None, None, None, None)
    seen: dict[tuple[str, str], int] = {}
    stack: list[ast.AST] = [tree]
    order = 0
    while stack:
        node = stack.pop()
        order += 1
        if isinstance(node, ast.Call):
            func = node.func
            kind = name = None
            if isinstance(func, ast.Attribute):
                kind, name = METHOD_CALL, func.attr
            elif isinstance(func, ast.Name):
                kind, name = FUNCTION_CALL, func.id
            if kind is not None:
                n = seen.get((kind, name), 0) + 1
                seen[(kind, name)] = n
                yield (path, order, 0, kind, name, None, None, node.lineno, n)
            if arguments and kind == METHOD_CALL:
                for place, value in _text_arguments(node):
                    yield (path, order, 0, ARGUMENT, name, value, "str", node.lineno, place)
            for i, kw in enumerate(node.keywords, start=1):
                if kw.arg is None:
                    continue
                v = kw.value
                if isinstance(v, ast.Constant):
                    value, vtype = repr(v.value), type(v.value).__name__
                else:
                    value, vtype = None, "expression"
                yield (path, order, i, KEYWORD, kw.arg, value, vtype, node.lineno, None)
        elif isinstance(node, ast.Constant) and isinstance(node.value, str):
            yield (path, order, 0, STRING, None, node.value, "str", node.lineno, None)
        stack.extend(reversed(list(ast.iter_child_nodes(node))))


def _storable(value):
    """Text with lone surrogates escaped, which valid source code may hold and UTF-8 may not."""
    return value.encode("utf-8", "backslashreplace").decode() if isinstance(value, str) else value


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in _ARROW_SCHEMA]
    return pa.RecordBatch.from_arrays(
        [pa.array([_storable(v) for v in c], type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA
    )


def _facts_of_batches(batches: Iterator[pa.RecordBatch], arguments: bool = False) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for batch in batches:
        for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist()):
            rows.extend(_file_facts(path, text, arguments))
            if len(rows) >= _FLUSH_ROWS:
                yield _to_batch(rows)
                rows = []
    if rows:
        yield _to_batch(rows)


def code_facts(scanned: DataFrame, arguments: bool = False) -> DataFrame:
    """Fact rows of every scanned file, in syntax-tree visit order (``ord``, ``seq``).

    ``arguments`` adds facts about the positional arguments of method calls.

    Each file is parsed by exactly one task; a file that is not valid UTF-8,
    starts with a byte-order mark or does not parse yields only its status.
    Input batches reach the Python worker capped by
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default) and
    facts leave in batches of a fixed row count, so worker memory stays
    bounded however large the corpus or a single file is.
    """
    files = scanned.select("path", "text")
    # Parsing is the costly step: when the listing arrives in fewer splits than
    # the cluster runs tasks (one large file of a table), spread the files by
    # path first, so every core parses; otherwise keep the scan's splits.
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < slots:
        files = files.repartition(slots, "path")
    return files.mapInArrow(partial(_facts_of_batches, arguments=arguments), FACT_SCHEMA)


RULE_S001 = "pyspark:S001"
RULE_S002 = "pyspark:S002"
RULE_S003 = "pyspark:S003"
RULE_S004 = "pyspark:S004"
RULE_S005 = "pyspark:S005"

# Methods that bring a whole result to the driver.
DRIVER_PULL_METHODS: tuple[str, ...] = ("collect", "toPandas")
MOUNT_PREFIX = "/mnt/"


def rule_id() -> Column:
    """The rule a fact triggers, or NULL; one projection covers all five rules."""
    kind, name, value = F.col("kind"), F.col("name"), F.col("value")
    return (
        F.when((kind == METHOD_CALL) & name.isin(list(DRIVER_PULL_METHODS)), F.lit(RULE_S001))
        .when(
            (kind == KEYWORD) & (name == "inferSchema") & (F.col("value_type") == "bool") & (value == "True"),
            F.lit(RULE_S002),
        )
        .when((kind == FUNCTION_CALL) & (name == "display"), F.lit(RULE_S003))
        .when((kind == STRING) & value.startswith(MOUNT_PREFIX), F.lit(RULE_S004))
        .when((kind == METHOD_CALL) & (name == "count") & (F.col("name_ord") > 2), F.lit(RULE_S005))
    )


def rule_hits(facts: DataFrame) -> DataFrame:
    """Facts that trigger a rule, with ``rule_id``; duplicates on one line are kept."""
    return facts.withColumn("rule_id", rule_id()).where(F.col("rule_id").isNotNull())


@dataclass(frozen=True)
class OwnCheck:
    """An organisation's own check: a condition on the facts of a file's calls, call keywords and text constants."""

    rule_id: str
    severity: str
    condition: Column | str


def own_hits(facts: DataFrame, checks: Sequence[OwnCheck]) -> DataFrame:
    """Facts that match own checks, with ``rule_id`` and ``severity``; a fact that matches several gives a row for each."""
    matches = [
        F.when(F.expr(c.condition) if isinstance(c.condition, str) else c.condition,
               F.struct(F.lit(c.rule_id).alias("rule_id"), F.lit(c.severity).alias("severity"))) for c in checks]
    if not matches:
        return facts.limit(0).withColumns({"rule_id": F.lit(""), "severity": F.lit("")})
    code = facts.where(F.col("kind").isin(METHOD_CALL, FUNCTION_CALL, KEYWORD, STRING))
    return code.withColumn("_match", F.explode(F.array_compact(F.array(*matches)))).select(*facts.columns, "_match.*")


def issue_type(severity: Column) -> Column:
    return F.when(severity == "MAJOR", "CODE_SMELL").otherwise("BUG")


#: Methods that read a table by name, and those that write one.
TABLE_READERS, TABLE_WRITERS = ("table",), ("saveAsTable", "insertInto")


def table_lineage(facts: DataFrame) -> DataFrame:
    """``(source_table, target_table, files)``: how many files read the one and write the other.

    ``facts`` must hold those about arguments.  A table counts where its name is
    the first argument as a text constant; A-Z in names become a-z.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    named = facts.where((F.col("kind") == ARGUMENT) & (F.col("name_ord") == 1))

    def tables(methods: Sequence[str], column: str) -> DataFrame:
        name = F.translate("value", upper, upper.lower()).alias(column)
        return named.where(F.col("name").isin(list(methods))).select("path", name).distinct()

    both = tables(TABLE_READERS, "source_table").join(tables(TABLE_WRITERS, "target_table"), "path")
    return both.groupBy("source_table", "target_table").agg(F.count("*").alias("files"))


def attach_rules(hits: DataFrame, rules: DataFrame, engine_id: str = "pyspark-checks") -> DataFrame:
    """Add severity, message, effort and type from the rule lookup table."""
    lookup = broadcast_if_small(rules.select("rule_id", "severity", "message", "effort_minutes"), 10_000)
    out = hits.join(lookup, "rule_id", "inner")
    return out.withColumns(
        {
            "type": issue_type(F.col("severity")),
            "engine_id": F.lit(engine_id),
        }
    )


def unparsable_files(scanned: DataFrame, facts: DataFrame) -> DataFrame:
    """Scanned files that yield no findings because they could not be read or parsed."""
    bad_text = scanned.where(F.col("text").isNull()).select("path", F.lit("invalid_utf8").alias("reason"))
    bad_parse = facts.where((F.col("kind") == FILE) & (F.col("name") == "syntax_error")).select(
        "path", F.lit("syntax_error").alias("reason")
    )
    return bad_text.unionByName(bad_parse)


def summary_by_rule(findings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule of the lookup: findings and distinct files (zero when none)."""
    per_rule = findings.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("path").alias("files")
    )
    return rules.select("rule_id", "severity").join(per_rule, "rule_id", "left").select(
        "rule_id",
        "severity",
        F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
    )


def top_files(findings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` files with the most findings, ties by path, ranked 1..k."""
    from pyspark.sql import Window

    per_file = findings.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("findings"))
    order = [F.col("findings").desc(), F.col("path").asc()]
    top = per_file.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "findings")


def issue_records(findings: DataFrame) -> DataFrame:
    """Findings shaped as generic issue records for an external code scanner."""
    return findings.select(
        F.col("engine_id").alias("engineId"),
        F.col("rule_id").alias("ruleId"),
        F.col("effort_minutes").cast("int").alias("effortMinutes"),
        "severity",
        "type",
        F.struct(
            F.col("message").alias("message"),
            F.col("path").alias("filePath"),
            F.struct(F.col("line").cast("int").alias("startLine")).alias("textRange"),
        ).alias("primaryLocation"),
    )

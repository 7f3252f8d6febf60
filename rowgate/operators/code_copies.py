"""Functions that were copied within or between source files.

Each file is parsed in one task, which gives every function a digest of its
syntax tree.  Only digests and places are grouped by Spark.
"""

from __future__ import annotations

import ast
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNCTION = (ast.FunctionDef, ast.AsyncFunctionDef)
FUNCTIONS = "path string, line int, name string, digest string"


def _parts(function: ast.AST) -> list:
    """What a function does: its parameters, body and annotations without name, decorators and docstring."""
    body = function.body[1:] if ast.get_docstring(function, clean=False) is not None else function.body
    return [type(function).__name__, function.args, body, function.returns, getattr(function, "type_params", [])]


def tree_digest(function: ast.AST) -> str:
    """Equal for functions with equal trees, wherever they stand.  Deep trees need no deep recursion."""
    digest = hashlib.sha256()
    todo = _parts(function)[::-1]
    while todo:
        part = todo.pop()
        if isinstance(part, list):
            said = f"[{len(part)}"
            todo.extend(reversed(part))
        elif isinstance(part, ast.AST):
            said = type(part).__name__
            todo.extend(getattr(part, field, None) for field in reversed(part._fields))
        else:
            said = f"{type(part).__name__} {part:x}" if type(part) is int else repr(part)
        digest.update(f"{said}\n".encode("utf-8", "backslashreplace"))
    return digest.hexdigest()


def _functions(text: str | None) -> Iterator[tuple[int, str, str]]:
    if text is None or text.startswith("\ufeff"):
        return
    try:
        tree = ast.parse(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return
    for node in ast.walk(tree):
        if isinstance(node, FUNCTION):
            yield node.lineno, node.name, tree_digest(node)


def functions_of(scanned: DataFrame) -> DataFrame:
    """``(path, line, name, digest)`` of every function in ``scanned`` (``path``, ``text``); unreadable files have none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(batch.column("path").to_pylist(), batch.column("text")):
                rows = [(path, *found) for found in _functions(text.as_py())]
                if rows:
                    columns = zip(*rows)
                    types = (pa.string(), pa.int32(), pa.string(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "line", "name", "digest"])

    return scanned.select("path", "text").mapInArrow(read, FUNCTIONS)


def copied_functions(functions: DataFrame) -> DataFrame:
    """Every function that has a copy, with the size of its group and the group's first function."""
    groups = functions.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("path", "line")).alias("first")).where("copies > 1")
    return functions.join(groups, "digest").select(
        "path", "line", "name", "copies", F.col("first.path").alias("first_path"), F.col("first.line").alias("first_line"))

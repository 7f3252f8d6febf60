"""Copied functions, in hand-worked files and against a plain comparison of trees."""

import ast
import os
from collections import defaultdict

from rowgate.operators import code_audit as A
from rowgate.operators.code_copies import copied_functions, functions_of
from rowgate.plans.code_audit import duplicate_functions

FIRST = '''
def load(path, n=1):
    """Read it."""
    return spark.read.text(path, "x", n)

class Job:
    @staticmethod
    def again(path, n = 1):  # the same
        return spark.read.text(path, 'x', n)

    async def later(path, n=1):
        return spark.read.text(path, "x", n)
'''
SECOND = '''
def outer():
    def inner(path, n=1): return (spark.read.text(path, "x", n))
    return inner

def other(Path, n=1):
    return spark.read.text(Path, "x", n)

def one(): return 1
def real(): return 1.0
def true(): return True
def empty(): "only a docstring"
def chain(): return ''' + " + ".join(["a"] * 300)


def test_copies_by_hand(spark):
    files = spark.createDataFrame(
        [("src/b.py", SECOND), ("src/a.py", FIRST), ("src/bad.py", "def f(:"), ("src/none.py", None), ("src/no.py", "")],
        "path string, text string")
    rows = sorted(map(tuple, copied_functions(functions_of(files)).collect()))
    assert rows == [("src/a.py", 2, "load", 3, "src/a.py", 2), ("src/a.py", 8, "again", 3, "src/a.py", 2),
                    ("src/b.py", 3, "inner", 3, "src/a.py", 2)]


def test_copies_match_dumped_trees(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        groups = defaultdict(list)
        for path, text in A.scan_sources(spark.read.parquet(os.path.join(d, "source_files.parquet"))).select("path", "text").collect():
            try:
                tree = ast.parse(text or "")
            except (SyntaxError, ValueError):
                continue
            if (text or "").startswith("\ufeff"):
                continue
            for node in list(ast.walk(tree)):
                if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
                    plain = ast.parse(ast.unparse(node)).body[0]
                    name, plain.name, plain.decorator_list = plain.name, "", []
                    if ast.get_docstring(plain, clean=False) is not None:
                        del plain.body[0]
                    groups[ast.dump(plain)].append((path, node.lineno, name))
        expected = {(*one, len(group), *min(group)[:2]) for group in groups.values() if len(group) > 1 for one in group}
        rows = duplicate_functions(spark, d).collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected

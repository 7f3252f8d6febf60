"""The code audit on made-up source files with hand-worked findings."""

import ast
import glob
import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowgate.operators import code_audit as A
from rowgate.plans import code_audit as Q
from rowgate.workspace import run_namespace, scratch_path

RULES = {"S001", "S002", "S003", "S004", "S005"}


def _listing(spark, files):
    rows = [(p, pd.Timestamp("2025-01-01").to_pydatetime(), len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


# Made-up snippets, one file each, with the rules they must trigger as (rule, line).
EDGE_FILES = {
    "src/a.py": (b"df.limit(1).collect()\n", [("S001", 1)]),
    "src/b.py": (b"import gc\ngc.collect()\n", [("S001", 2)]),
    "src/c.py": (b"df.toPandas()\n", [("S001", 1)]),
    "src/d.py": (b"collect()\nf = df.collect\n# df.collect()\ns = 'df.collect()'\n", []),
    "src/e.py": (b"a.collect(); b.collect()\n", [("S001", 1), ("S001", 1)]),
    "src/f.py": (b"(df\n  .where(x)\n  .collect())\n", [("S001", 1)]),
    "src/g.py": (b"load(inferSchema=True)\n", [("S002", 1)]),
    "src/h.py": (b"load(inferSchema='True')\nload(inferSchema=1)\nr.option('inferSchema', True)\n", []),
    "src/i.py": (b"display(df)\ndf.display()\n", [("S003", 1)]),
    "src/j.py": (b"p = '/mnt/a'\nq = f'{root}/mnt/a'\n", [("S004", 1), ("S004", 2)]),
    "src/k.py": (b"p = 'file:/mnt/a'\nq = b'/mnt/a'\nr = '/mnt'\n", []),
    "src/l.py": (b"r.csv('/mnt/a', inferSchema=True)\n", [("S002", 1), ("S004", 1)]),
    "src/m.py": (b"for x in y:\n    df.count()\n", []),
    "src/n.py": (b"df.count()\nF.count('x')\nitems.count(1)\n", [("S005", 3)]),
    "src/o.py": (b"df.collect()\ndef broken(:\n", []),
    "src/pkg/__init__.py": (b"df.collect()\n", [("S001", 1)]),
    "src/_hidden.py": (b"df.collect()\n", [("S001", 1)]),
    "src/.dot.py": (b"df.collect()\n", [("S001", 1)]),
    "src/empty.py": (b"", []),
    "src/bom.py": (b"\xef\xbb\xbfdf.collect()\n", []),
    "src/crlf.py": (b"x = 1\r\ndf.collect()\r\n", [("S001", 2)]),
    "src/bad_utf8.py": (b"df.collect()\n\xff\xfe\n", []),
    "src/upper.PY": (b"df.collect()\n", []),
    "jobs/other_root.py": (b"df.collect()\n", []),
    "src/doc.py": (b'"""/mnt/docs"""\n@deco("/mnt/x")\ndef f():\n    pass\n', [("S004", 1), ("S004", 2)]),
    "src/adjacent.py": (b"p = ('/mnt/' 'a')\n", [("S004", 1)]),
}


def test_edge_snippets(spark):
    listing = _listing(spark, {p: c for p, (c, _) in EDGE_FILES.items()})
    rules = spark.createDataFrame(
        [(f"pyspark:{r}", "MAJOR", "m", 15) for r in sorted(RULES)],
        "rule_id string, severity string, message string, effort_minutes int",
    )
    got = Counter(
        (r["path"], r["rule_id"].split(":")[1], r["line"])
        for r in Q.findings_of(listing, rules).collect()
    )
    want = Counter((p, rule, line) for p, (_, hits) in EDGE_FILES.items() for rule, line in hits)
    assert got == want
    scanned = A.scan_sources(listing)
    bad = {r["path"]: r["reason"] for r in A.unparsable_files(scanned, A.code_facts(scanned)).collect()}
    assert bad == {"src/o.py": "syntax_error", "src/bom.py": "syntax_error", "src/bad_utf8.py": "invalid_utf8"}


def test_export_is_ordered_and_counted(spark, sf001):
    listing = spark.read.parquet(os.path.join(sf001, "source_files.parquet"))
    rules = spark.read.parquet(os.path.join(sf001, "audit_rules.parquet"))
    export = Q.export_findings(listing, rules, scratch_path(spark, "export-test"))
    records = []
    for part in sorted(glob.glob(os.path.join(export.path.replace("file:", ""), "part-*.json"))):
        with open(part) as fh:
            records.extend(json.loads(line) for line in fh)
    assert export.total == len(records) == Q.audit_findings(spark, sf001).count()
    roots = ("src", "notebooks")
    keys = [(roots.index(r["primaryLocation"]["filePath"].split("/")[0]), r["primaryLocation"]["filePath"]) for r in records]
    assert keys == sorted(keys)


def test_summary_and_top_files(spark, sf001):
    findings = Q.audit_findings(spark, sf001).toPandas()
    summary = {r["rule_id"]: (r["findings"], r["files"]) for r in Q.audit_summary_by_rule(spark, sf001).collect()}
    assert len(summary) == 5
    for rule, (n, files) in summary.items():
        sub = findings[findings.rule_id == rule]
        assert (n, files) == (len(sub), sub.path.nunique())
    top = Q.audit_top_files(spark, sf001).collect()
    counts = findings.groupby("path").size().reset_index(name="n")
    counts = counts.sort_values(["n", "path"], ascending=[False, True]).head(20)
    assert [(r["rank"], r["path"], r["findings"]) for r in top] == [
        (i + 1, p, n) for i, (p, n) in enumerate(zip(counts.path, counts.n))
    ]


def test_incremental_audit_equals_full_audit_restricted(spark, sf001):
    from datetime import datetime

    from rowgate.workspace import run_namespace

    listing = spark.read.parquet(os.path.join(sf001, "source_files.parquet"))
    rules = spark.read.parquet(os.path.join(sf001, "audit_rules.parquet"))
    t = datetime(2025, 7, 1)
    ns = run_namespace("auditinc")
    got = Q.run_incremental_audit(spark, listing, rules, ns, t)
    recent = {r["path"] for r in listing.where(listing.modified_at >= t).select("path").collect()}
    full = Q.audit_findings(spark, sf001).collect()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in full if r["path"] in recent)
    # The next run starts from the stored mark and replaces, never duplicates, findings.
    Q.run_incremental_audit(spark, listing, rules, ns)
    table = spark.read.table(ns.table(Q.AUDIT_FINDINGS)).collect()
    assert Counter(tuple(r) for r in table) == Counter(tuple(r) for r in full if r["path"] in recent)


def test_lone_surrogate_does_not_stop_the_audit(spark):
    files = {"src/odd.py": b'x = "\\ud800"\ndf.collect()\n', "src/next.py": b"display(df)\n"}
    facts = A.code_facts(A.scan_sources(_listing(spark, files))).collect()
    assert {(f["path"], f["name"]) for f in facts if f["name"]} >= {("src/odd.py", "collect"), ("src/next.py", "display")}


def source_listing(spark, files):
    return _listing(spark, {path: text.encode() for path, text in files.items()})


def test_lineage_joins_reads_and_writes_within_a_file(spark):
    files = source_listing(spark, {
        "src/a.py": "x = spark.table('DB.Raw')\nx.write.saveAsTable('db.clean')\nx.write.saveAsTable('db.clean')\n",
        "src/b.py": "any.thing().table('db.raw', 1).write.insertInto('DB.CLEAN')\nspark.table('db.Ä')\n",
        "src/same.py": "spark.table('t').write.insertInto('t')\n",
        "src/reads.py": "spark.table('db.raw')\n",
        "src/none.py": "n = 'v'\nspark.table(n)\nspark.table(f'a{n}')\nspark.table(b'a')\nspark.table(name='a')\ntable('a')\n"
                       "spark.table('\\ud800')\nspark.table(*['a'])\nspark.table(n, 'a')\nspark.Table('a')\nx.saveAsTable('out')\n",
        "tests/c.py": "spark.table('db.raw').write.saveAsTable('db.clean')\n",
    })
    found = A.table_lineage(A.code_facts(A.scan_sources(files), arguments=True))
    assert sorted(map(tuple, found.collect())) == [("db.raw", "db.clean", 2), ("db.Ä", "db.clean", 1), ("t", "t", 1)]


def test_own_checks_add_findings_and_leave_the_shipped_ones(spark, sf0001):
    files = source_listing(spark, {"src/a.py": "df.show()\nshow()\ns = 'on /mnt/a and /mnt/b'\nt = '/mnt/a'\nb = b'x/mnt/'\ndf.show(); df.show()\n"})
    rules = spark.read.parquet(os.path.join(sf0001, "audit_rules.parquet"))
    checks = [*Q.OWN_CHECKS, A.OwnCheck("own:all", "MINOR", F.col("name") == "show")]
    name = Q.run_custom_checks(spark, files, rules, run_namespace("own"), checks)
    assert sorted((r["rule_id"], r["line"], r["type"]) for r in spark.read.table(name).collect()) == [
        ("own:U001", 1, "CODE_SMELL"), ("own:U001", 6, "CODE_SMELL"), ("own:U001", 6, "CODE_SMELL"), ("own:U002", 3, "BUG"),
        ("own:all", 1, "BUG"), ("own:all", 2, "BUG"), ("own:all", 6, "BUG"), ("own:all", 6, "BUG"), ("pyspark:S004", 4, "BUG")]
    shipped = Q.audit_findings(spark, sf0001).select("path", "line", "rule_id", "severity", "type")
    both = Q.custom_code_checks_job(spark, sf0001).where("rule_id NOT LIKE 'own:%'")
    assert sorted(both.collect()) == sorted(shipped.collect())
    with pytest.raises(ValueError, match="shipped"):
        Q.run_custom_checks(spark, files, rules, run_namespace("own"), [A.OwnCheck("pyspark:S001", "MAJOR", "true")])

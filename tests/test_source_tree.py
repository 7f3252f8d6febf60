"""Reading a real folder of source files: every name is seen, then audited."""

import os
import tempfile
from collections import Counter

from rowgate.operators import code_audit as A
from rowgate.plans.code_audit import findings_of
from rowgate.sources.source_tree import read_source_tree

# Made-up job files, written to a temporary folder by the test.
FILES = {
    "src/pkg/__init__.py": b"df.collect()\n",
    "src/_private.py": b"df.toPandas()\n",
    "src/.hidden.py": b"display(df)\n",
    "src/empty.py": b"",
    "notebooks/nb.py": b"spark.read.csv('/mnt/raw', inferSchema=True)\n",
    "notebooks/readme.md": b"df.collect()\n",
    "jobs/other.py": b"df.collect()\n",
}


def test_every_file_is_listed_and_audited(spark):
    root = tempfile.mkdtemp(prefix="rowgate-tree-")
    for rel, content in FILES.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
    listing = read_source_tree(spark, root, files_per_partition=2)
    rows = {r["path"]: (r["length"], bytes(r["content"])) for r in listing.collect()}
    assert rows == {p: (len(c), c) for p, c in FILES.items()}
    assert listing.rdd.getNumPartitions() == 4
    scanned = {r["path"] for r in A.scan_sources(listing).collect()}
    assert scanned == {"src/pkg/__init__.py", "src/_private.py", "src/.hidden.py", "src/empty.py", "notebooks/nb.py"}
    rules = spark.createDataFrame(
        [(f"pyspark:S00{i}", "MAJOR", "m", 15) for i in range(1, 6)],
        "rule_id string, severity string, message string, effort_minutes int",
    )
    got = Counter((r["path"], r["rule_id"]) for r in findings_of(listing, rules).collect())
    assert got == Counter({
        ("src/pkg/__init__.py", "pyspark:S001"): 1,
        ("src/_private.py", "pyspark:S001"): 1,
        ("src/.hidden.py", "pyspark:S003"): 1,
        ("notebooks/nb.py", "pyspark:S002"): 1,
        ("notebooks/nb.py", "pyspark:S004"): 1,
    })

"""The dataset manifest against a plain in-memory Merkle tree."""

import hashlib

from pyspark.sql import functions as F

from rowgate.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


def made_up_rows():
    """One source with several blocks, one with a single row, one without a name, and repeated rows."""
    rows = [(i, "big", "en", i % 7, f"text {i}\n", "x", 1) for i in range(1600)]
    rows += [(5000, "one", None, None, "é\n", "x", 1), (5001, None, "en", 1, None, "x", 1), (5002, None, "en", 0, "", "x", 1)]
    return rows + [(6000, "twice", "en", 2, "ab", "x", 1)] * 2


def test_leaves_roots_and_proofs_match_a_plain_tree(spark):
    rows = made_up_rows()
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(leaf_of((row[0], row[1], row[2], row[3], row[4])))
    subroots = {s: root_of(trees[s]) for s in trees}
    root = root_of([subroots[s] for s in sorted(trees, key=lambda s: (s is not None, s or ""))])

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = merkle.build_manifest(docs, received, with_proof=True).collect()
    assert sorted(r["leaf"] for r in found) == sorted(leaf for tree in trees.values() for leaf in tree)
    assert {r["root"] for r in found} == {root}
    source = {row[0]: row[1] for row in rows}
    for r in found:
        proof = [(step["place"], step["others"]) for step in r["proof"]]
        assert r["subroot"] == subroots[source[r["doc_id"]]]
        assert merkle.fold(r["leaf"], proof) == root
        assert r["proof_sha256"] == digest(d for _, others in proof for d in others)
        altered = r["doc_id"] < 1600 and r["doc_id"] % 2 == 0 or r["doc_id"] == 5000
        assert r["verified"] == (r["folded_root"] == root) == (not altered)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    (row,) = merkle.build_manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["verified"]
    assert row["proof_sha256"] == digest([])
    assert merkle.build_manifest(docs.limit(0)).count() == 0

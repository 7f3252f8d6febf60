"""Identity clusters against a union-find on the driver; the segment model against its hold-out."""

import os

import pandas as pd
import pytest

from rowgate.operators.identity import cluster_profiles, connected_components, customer_memberships
from rowgate.plans import customer_links as Q
from rowgate.plans.customer_rules import EMAIL_OK_SQL_EXPR, FAILURES_STRING_SQL_EXPR, ID_OK_SQL_EXPR, BLANKS_SQL_EXPR
from tests.compare import duckdb_rows


def union_find_clusters(data_dir):
    keys = duckdb_rows(
        f"""SELECT record_id,
               CASE WHEN {ID_OK_SQL_EXPR} THEN 'id:' || trim(customer_id, {BLANKS_SQL_EXPR}) END AS k1,
               CASE WHEN {EMAIL_OK_SQL_EXPR} THEN 'email:' || lower(trim(email, {BLANKS_SQL_EXPR})) END AS k2
            FROM customers_bronze""",
        data_dir,
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for rid, k1, k2 in keys.itertuples(index=False, name=None):
        rid = int(rid)
        parent.setdefault(rid, rid)
        for k in (k1, k2):
            if k is None or (isinstance(k, float) and pd.isna(k)):
                continue
            if k in owner:
                union(rid, owner[k])
            else:
                owner[k] = rid
    return {r: find(r) for r in parent}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["record_id"]: r["cluster_id"] for r in Q.customer_identity_clusters(spark, d).collect()}
    assert got == union_find_clusters(d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cluster_sizes_and_profiles_match_union_find(spark, data_root, folder):
    from collections import Counter, defaultdict

    d = os.path.join(data_root, folder)
    comp = union_find_clusters(d)
    sizes = Counter(Counter(comp.values()).values())
    want_sizes = {(s, c, s * c) for s, c in sizes.items()}
    got_sizes = {tuple(r) for r in Q.identity_cluster_sizes(spark, d).collect()}
    assert got_sizes == want_sizes

    keys = duckdb_rows(
        f"""SELECT record_id,
               CASE WHEN {ID_OK_SQL_EXPR} THEN trim(customer_id, {BLANKS_SQL_EXPR}) END AS k1,
               CASE WHEN {EMAIL_OK_SQL_EXPR} THEN lower(trim(email, {BLANKS_SQL_EXPR})) END AS k2
            FROM customers_bronze""",
        d,
    )
    recs, rows, ids, emails = defaultdict(set), Counter(), defaultdict(set), defaultdict(set)
    for rid, k1, k2 in keys.itertuples(index=False, name=None):
        c = comp[int(rid)]
        recs[c].add(int(rid))
        rows[c] += 1
        if isinstance(k1, str):
            ids[c].add(k1)
        if isinstance(k2, str):
            emails[c].add(k2)
    profile = [(c, len(recs[c]), rows[c], len(ids[c]), len(emails[c])) for c in recs]
    profile.sort(key=lambda p: (-p[3], -p[1], p[0]))
    got = [tuple(r) for r in Q.largest_identity_clusters(spark, d).collect()]
    assert got == profile[:20]


def test_components_of_a_chain_and_isolated_nodes(spark):
    # A long chain needs many rounds; node 9 has no keys at all.
    nodes = spark.createDataFrame([(i,) for i in range(10)], "node long")
    edges = [(i, f"k{i}") for i in range(8)] + [(i + 1, f"k{i}") for i in range(8)]
    memberships = spark.createDataFrame(edges, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, memberships).collect()}
    assert got == {**{i: 0 for i in range(9)}, 9: 9}


def test_components_with_a_hot_key_match_union_find(spark):
    # One key is shared by a third of the nodes; the rest form chains of
    # three and isolated nodes, with duplicate memberships.
    n = 300
    edges = [(i, "hot") for i in range(0, n, 3)]
    edges += [(i, f"c{i // 9}") for i in range(1, n, 3)] + [(i, f"c{i // 9}") for i in range(1, n, 3)]
    edges += [(i, f"d{i // 6}") for i in range(2, n, 3) if i % 4]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    memberships = spark.createDataFrame(edges, "node long, key string").repartition(7)
    parent = {i: i for i in range(n)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for node, key in edges:
        if key in owner:
            a, b = find(node), find(owner[key])
            parent[max(a, b)] = min(a, b)
        else:
            owner[key] = node
    want = {i: find(i) for i in range(n)}
    got = {r["node"]: r["component"] for r in connected_components(nodes, memberships).collect()}
    assert got == want


def test_many_links_are_not_copied_to_every_machine(spark):
    nodes = spark.range(240_000).withColumnRenamed("id", "node")
    found = connected_components(nodes, nodes.selectExpr("node", "node div 2 AS key"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("component != node - node % 2").count() == 0
    assert found.count() == 240_000


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_components_that_take_several_rounds(spark, broadcast_rows):
    # Leaves around large centres, and centres in a line: 100-0, 100-1, ..., 101-9, 101-10, ...
    edges = [(100 + c, leaf) for c in range(5) for leaf in range(9 * c, 9 * c + 10)] + [(60, 61), (61, 62)]
    memberships = spark.createDataFrame([(n, i) for i, e in enumerate(edges) for n in e], "node long, key long")
    nodes = memberships.select("node").distinct()
    got = {r["node"]: r["component"] for r in connected_components(nodes, memberships, broadcast_rows).collect()}
    assert got == {n: 60 if 60 <= n <= 62 else 0 for e in edges for n in e}


def test_each_email_is_matched_once(spark, sf0001):
    keys = customer_memberships(spark.read.parquet(os.path.join(sf0001, "customers_bronze.parquet")))
    assert keys._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_profiles_do_not_copy_rows_for_each_count(spark):
    raw = spark.createDataFrame(
        [(1, "A", "a@x.org"), (1, "A", "a@x.org"), (2, " A", "b@x.org"), (3, None, "none")],
        "record_id long, customer_id string, email string")
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "record_id long, cluster_id long")
    profiles = cluster_profiles(raw, clusters)
    assert sorted(map(tuple, profiles.collect())) == [(1, 2, 3, 1, 2), (3, 1, 1, 0, 0)]
    assert "Expand" not in profiles._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_model_accuracy_and_coverage(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    model = Q.segment_model(spark, d)
    assert model.accuracy >= 0.6
    out = Q.segment_predictor(spark, d).toPandas()
    want = duckdb_rows(
        f"SELECT DISTINCT record_id FROM customers_bronze WHERE {FAILURES_STRING_SQL_EXPR} = 'segment_unknown'", d
    )
    assert sorted(out.record_id) == sorted(want.record_id)
    assert set(out.predicted_segment) <= {"RETAIL", "WHOLESALE", "ONLINE"}
    assert out.predicted_segment.notna().all()

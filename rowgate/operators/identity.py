"""Link records that share an identifier into clusters (connected components).

Records and identifiers form a bipartite graph: a record points to each of
its keys (a trimmed customer id, a normalised valid email).  Only the first
step reads those: it links every record to the smallest record that holds one
of its keys, so a key shared by a huge number of records (a placeholder id)
gives one link per record, and no pair of records is ever materialised.

From then on there are only links between record ids.  In each round, every
record hooks onto the smallest one it is linked with, the hooks are resolved
by pointer jumping, and the links are rewritten to the new roots.  Links
within one root are done and go, so each round works on what is still open.
When no link is left, every root is the smallest record id of its component.

Rounds are checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowgate.functions.rules import matches, present
from rowgate.functions.text import blank_trim
from rowgate.workspace import checkpoint_root


def _checkpoint_counting(df: DataFrame, **counts: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return aggregates observed by the same job.

    The counts that steer the loop (hooks found, pointers moved) ride along
    in the job that writes the checkpoint instead of costing a second job.
    """
    obs = Observation()
    out = df.observe(obs, *[c.alias(name) for name, c in counts.items()]).checkpoint()
    return out, obs.get


#: Hooks of which a copy may go to the driver and every executor, about 5 MB; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def _pointers(hooks: DataFrame, n: int, broadcast_rows: int, root: str, target: str) -> DataFrame:
    """``hooks`` with its columns renamed, ready to be joined; ``n`` is their number."""
    step = hooks.select(F.col("root").alias(root), F.col("target").alias(target))
    return F.broadcast(step) if n <= broadcast_rows else step.hint("merge")


def _resolve_hooks(hooks: DataFrame, n: int, broadcast_rows: int) -> DataFrame:
    """Follow ``root -> target`` hooks to their final target (pointer jumping).

    Every hook points to a smaller root, so the hooks form a forest and each
    jump at least halves the remaining path lengths.  A hook that finds
    nothing to jump to is settled and set aside.  ``n`` is the number of
    hooks; jumping never changes it.
    """
    moving, settled = hooks, None
    while True:
        everything = moving if settled is None else moving.unionByName(settled)
        jumped, seen = _checkpoint_counting(
            moving.join(_pointers(everything, n, broadcast_rows, "target", "next"), "target", "left").select(
                "root", F.coalesce("next", "target").alias("target"), F.col("next").isNotNull().alias("moved")
            ),
            moved=F.count_if("moved"),
        )
        done = jumped.where(~F.col("moved")).drop("moved")
        settled = done if settled is None else settled.unionByName(done)
        if seen["moved"] == 0:
            return settled
        moving = jumped.where("moved").drop("moved")


def connected_components(nodes: DataFrame, memberships: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Component of every node: the smallest node id reachable through shared keys.

    ``nodes`` has a column ``node`` (unique ids); ``memberships`` has
    ``node, key`` rows (any number of keys per node, duplicates allowed).
    Returns ``node, component``.

    A chain of links collapses in one round plus a logarithmic number of
    jumps.  Rounds run until no link is left, however many that takes.  A root
    hooked in one round never appears in later ones, so the hooks of all
    rounds, each followed through the later ones, give every node's component.

    Hooks are joined by broadcast when their counted number is at most
    ``broadcast_rows``, and by a shuffle join otherwise.
    """
    checkpoint_root(nodes.sparkSession)
    members = memberships.select("key", "node").checkpoint()
    smallest = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    links = members.join(smallest.select("key", "low"), "key").where("low < node").select(
        F.col("node").alias("high"), "low").distinct().checkpoint()
    rounds = []
    while True:
        hooks, seen = _checkpoint_counting(
            links.groupBy(F.col("high").alias("root")).agg(F.min("low").alias("target")), hooks=F.count(F.lit(1)))
        n = seen["hooks"]
        if n == 0:
            break
        resolved = _resolve_hooks(hooks, n, broadcast_rows)
        rounds.append((resolved, n))
        for end in ("high", "low"):
            links = links.join(_pointers(resolved, n, broadcast_rows, end, "root"), end, "left").withColumn(
                end, F.coalesce("root", end)).drop("root")
        links = links.where("low != high").select(
            F.greatest("low", "high").alias("high"), F.least("low", "high").alias("low")).distinct().checkpoint()
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))
    found, total = rounds.pop()
    for resolved, n in reversed(rounds):
        earlier = resolved.join(_pointers(found, total, broadcast_rows, "target", "next"), "target", "left").select(
            "root", F.coalesce("next", "target").alias("target"))
        found, total = earlier.unionByName(found), total + n
    return nodes.join(_pointers(found, total, broadcast_rows, "node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def linking_id(raw: DataFrame) -> Column:
    """The trimmed customer id, NULL where it is missing or blank."""
    return F.when(present(raw.schema, "customer_id"), blank_trim(F.col("customer_id")))


def linking_email(raw: DataFrame) -> Column:
    """The trimmed email in lower case, NULL where it isn't valid."""
    return F.when(matches(raw.schema, "email"), F.lower(blank_trim(F.col("email"))))


def customer_memberships(raw: DataFrame) -> DataFrame:
    """Identifier keys of each record: its trimmed customer id and its normalised valid email."""
    # Trimming and matching every email is the costly step: when the records
    # arrive in fewer splits than the cluster runs tasks (one large row group),
    # spread them by id first so every core works; otherwise keep the splits.
    slots = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < slots:
        raw = raw.repartition(slots, "record_id")
    keys = F.array(F.concat(F.lit("id:"), linking_id(raw)), F.concat(F.lit("email:"), linking_email(raw)))
    return raw.select(F.col("record_id").alias("node"), F.explode(keys).alias("key")).where("key is not null")


def identity_clusters(raw: DataFrame) -> DataFrame:
    """``record_id, cluster_id``: records linked through shared ids or emails, transitively."""
    nodes = raw.select(F.col("record_id").alias("node")).distinct()
    comps = connected_components(nodes, customer_memberships(raw))
    return comps.select(F.col("node").alias("record_id"), F.col("component").alias("cluster_id"))


def cluster_size_distribution(clusters: DataFrame) -> DataFrame:
    """``cluster_records, clusters, records``: how many clusters have each size.

    Sizes are counted per cluster with partial aggregation, so the largest
    cluster contributes one small row per task, not its records.
    """
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_records"))
    return sizes.groupBy("cluster_records").agg(F.count(F.lit(1)).alias("clusters")).select(
        F.col("cluster_records").cast("bigint").alias("cluster_records"),
        F.col("clusters").cast("bigint").alias("clusters"),
        (F.col("cluster_records") * F.col("clusters")).cast("bigint").alias("records"),
    )


def cluster_profiles(raw: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: records, raw rows, distinct linking ids and distinct linking emails.

    A cluster holding many distinct customer ids is usually glued together by
    a placeholder id or a shared mailbox rather than being one customer.  Rows
    are first counted per record, and each cluster's keys made distinct, so
    only counts meet where a huge cluster comes together.
    """
    clusters = clusters.select("record_id", "cluster_id")
    rows = raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("n")).join(clusters, "record_id")
    sizes = rows.groupBy("cluster_id").agg(
        F.count("record_id").cast("bigint").alias("records"), F.sum("n").cast("bigint").alias("rows"))
    keys = customer_memberships(raw).withColumnRenamed("node", "record_id").join(clusters, "record_id").select(
        "cluster_id", "key").distinct()
    kinds = keys.groupBy("cluster_id").agg(
        F.count_if(F.col("key").startswith("id:")).alias("customer_ids"),
        F.count_if(F.col("key").startswith("email:")).alias("emails"))
    return sizes.join(kinds, "cluster_id", "left").select(
        "cluster_id", "records", "rows", F.coalesce("customer_ids", F.lit(0)).cast("bigint").alias("customer_ids"),
        F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"))

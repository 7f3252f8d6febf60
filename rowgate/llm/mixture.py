"""Mix document sources to target weights and deal the mix over output shards.

Every source is cut into blocks of documents by a keyed hash.  A source's
target decides how often its blocks are drawn: whole passes first, then single
blocks in permuted order until the target is met.  A splitting tree divides
the sources' exact block quotas among the shards, each split drawn from a
multivariate hypergeometric distribution, so every shard is a fair sample of
the mix.  Shards then take disjoint runs of each source's permuted blocks and
shuffle their documents locally.

The driver holds one number for each source and block, whatever the corpus
size; documents never pass through it.  The same seed gives the same mix.

A missing text has size 0.  A missing source is a source of its own, last in
order.  Repeated rows fall into one block and are drawn alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import free_name
from rowgate.workspace import cut_lineage

BLOCKS_PER_SOURCE = 1024
#: Words of one output file; a larger shard is spread over several.
WORDS_PER_FILE = 20_000_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII blanks; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; nobody gets over ``most_repeats`` times its own size.

    What a full source can't take is shared again among the others.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, full = np.zeros(len(sizes)), sizes == 0
    while not full.all():
        left = sizes.sum() - targets[full].sum()
        share = np.where(full, 0, left * weights / weights[~full].sum())
        over = ~full & (share > most_repeats * sizes)
        if not over.any():
            return np.where(full, targets, share)
        targets[over] = most_repeats * sizes[over]
        full |= over
    return targets


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Numbers of the blocks to draw, in order, so that their words come near ``target``."""
    total, held = words.sum(), np.flatnonzero(words)
    if not total:
        return held
    passes = int(target // total)
    left = target - passes * total
    order = rng.permutation(held)
    extra, rest = [], []
    for block in order:
        if words[block] <= left:
            extra.append(block)
            left -= words[block]
        else:
            rest.append(block)
    if rest:
        nearest = min(rest, key=lambda b: words[b])
        if words[nearest] - left < left:
            extra.append(nearest)
    return np.concatenate([*(rng.permutation(held) for _ in range(passes)), np.array(extra, int)]).astype(int)


def split_quotas(quotas: np.ndarray, shards: int, seed: Sequence[int]) -> np.ndarray:
    """Deal the sources' block quotas over ``shards`` rows; columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    share = np.random.default_rng(seed).multivariate_hypergeometric(
        quotas, int(quotas.sum() * left // shards), method="marginals")
    return np.vstack([split_quotas(share, left, [*seed, 0]), split_quotas(quotas - share, shards - left, [*seed, 1])])


def plan_mixture(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, shards: int = 64,
                 seed: int = 0, blocks: int = BLOCKS_PER_SOURCE, key: str = "doc_id", text: str = "text",
                 source: str = "source") -> DataFrame:
    """``(key, source, size, block, source_size, target, shards)`` for every document.

    ``shards`` lists the shards that take the document, once for each draw.
    Sources take ``weights`` in turn, in code-point order.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).cast("int").alias("block")))
    held = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).toPandas()
    names = sorted(held["source"].dropna().unique()) + [None] * int(held["source"].isna().any())
    place = {name: i for i, name in enumerate(names)}
    words = np.zeros((len(names), blocks), np.int64)
    where = [place[None if pd.isna(s) else s] for s in held["source"]]
    words[where, held["block"].to_numpy(int)] = held["words"]
    sizes = words.sum(axis=1)
    targets = fill_targets(sizes, np.resize(weights, len(names)), most_repeats)
    drawn = [draw_blocks(words[i], targets[i], np.random.default_rng([seed, i])) for i in range(len(names))]
    quotas = split_quotas(np.array([len(d) for d in drawn], int), shards, [seed]) if names else np.zeros((shards, 0), int)
    takers: dict[tuple[int, int], list[int]] = {(where[n], b): [] for n, b in enumerate(held["block"])}
    for i, order in enumerate(drawn):
        for block, shard in zip(order.tolist(), np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            takers[i, block].append(shard)
    rows = [(names[i], int(b), int(sizes[i]), float(targets[i]), to) for (i, b), to in takers.items()]
    plan = spark.createDataFrame(
        rows, "plan_source string, plan_block int, source_size long, target double, shards array<int>")
    return sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["plan_source"])
                      & (sized["block"] == plan["plan_block"])).drop("plan_source", "plan_block")


def mix_sources(docs: DataFrame, *, shards: int = 64, seed: int = 0, key: str = "doc_id",
                **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each draw, shuffled within each output shard."""
    plan = plan_mixture(docs, shards=shards, seed=seed, key=key, **options)
    total = plan.agg(F.sum(F.col("size") * F.size("shards"))).first()[0] or 0
    files = max(1, -(-total // (shards * WORDS_PER_FILE)))
    draws = plan.dropDuplicates(["key"]).select("key", F.posexplode("shards").alias("draw", "shard"))
    own = free_name(docs, "drawn")
    draws = draws.select(F.col("key").alias(f"{own}_key"), F.struct(
        "shard", F.pmod(F.xxhash64(F.lit(seed + 1), "key", "draw"), F.lit(files)).alias("file"),
        F.xxhash64(F.lit(seed + 2), "key", "draw").alias("order")).alias(own))
    mixed = docs.join(draws, docs[key].eqNullSafe(draws[f"{own}_key"]))
    return (mixed.repartition(F.col(f"{own}.shard"), F.col(f"{own}.file"))
            .sortWithinPartitions(f"{own}.shard", f"{own}.file", f"{own}.order").select(*(docs[c] for c in docs.columns)))

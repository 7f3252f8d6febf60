"""Exact top-k search by inner product: a Voronoi join of queries and data.

One more component gives all data vectors the same length, and queries are
stretched to it.  That changes no ranking, and the largest inner product becomes
the smallest distance, so the triangle inequality holds.

Pivots divide the queries into cells.  A summary of the data, the nearest
distances to each pivot, bounds how far the k-th neighbour of any query in a cell
can be, and so how far from the cell's pivot a vector may lie to matter.  Cells
that want mostly the same vectors form a group; a vector goes only to groups
that want it, is compared there exactly, and the groups' best are merged.

Groups are dealt in blocks of bounded size, so neither a popular cell nor many
queries make a large task.  Vectors hold integers; inner products must fit in
53 bits.  Vectors that are missing or hold a missing or non-finite component
take no part; a shorter vector counts as filled up with zeros; exactly
repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.workspace import cut_lineage

PIVOTS = 64
BLOCK_BYTES = 32 << 20  # vectors of one side in a task


def quantise(vectors: DataFrame, *, scale: int = 1024, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id, vector)`` with every component as ``floor(scale * x)``, packed in 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for one, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                x = pc.cast(vector.values, pa.float64()).to_numpy(zero_copy_only=False) if vector.is_valid else None
                if x is not None and np.isfinite(x).all():
                    ids.append(one)
                    packed.append(np.floor(x * scale).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "vector"])

    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector")).where("id is not null")
    return source.mapInArrow(pack, "id long, vector binary").distinct()


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        x = np.frombuffer(vector.as_buffer(), np.int64)
        row[:len(x)] = x
    return out


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=-1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_squares(x)[:, None] + _squares(pivots) - 2 * x @ pivots.T, 0))


def _grouped(shared: np.ndarray, total: int, copies: int = 2) -> list[int]:
    """The group of each query cell, given how many vectors each two cells both want.

    A cell joins a larger one that wants most of its vectors and few others.
    What counts as most is lowered until vectors are sent ``copies`` times at most, on average.
    """
    wanted = shared.diagonal()
    for share in (0.8, 0.6, 0.4, 0.2, 0.0):
        leaders: list[int] = []
        group, sent = [0] * len(wanted), 0
        for cell in np.argsort(-wanted, kind="stable"):
            fit = [g for g, lead in enumerate(leaders) if shared[cell, lead] >= share * wanted[lead]]
            if fit:
                group[cell] = max(fit, key=lambda g: shared[cell, leaders[g]])
                sent += wanted[cell] - shared[cell, leaders[group[cell]]]
            else:
                group[cell] = len(leaders)
                leaders.append(cell)
                sent += wanted[cell]
        if sent <= copies * total:
            break
    return group


def _best(asked: pa.Table, offered: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best of the offered vectors for each query, a few queries at a time."""
    ids, others = asked.column("id").to_numpy(), offered.column("id").to_numpy()
    found = []
    if len(ids) and len(others):
        order = np.argsort(others, kind="stable")
        others = others[order]
        theirs = _matrix(offered.column("vector").combine_chunks(), width)[order]
        own = _matrix(asked.column("vector").combine_chunks(), width)
        step = max(1, BLOCK_BYTES // (8 * len(others)))
        for start in range(0, len(ids), step):
            scores = own[start:start + step] @ theirs.T
            scores[ids[start:start + step, None] == others[None]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(others) > k else np.full(len(scores), -np.inf)
            for one, row, limit in zip(ids[start:start + step], scores, least):
                hits = np.flatnonzero((row >= limit) & (row > -np.inf))
                hits = hits[np.argsort(-row[hits], kind="stable")[:k]]  # ties stay in order of id
                found.append((np.full(len(hits), one), others[hits], row[hits].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def deal(vectors: DataFrame, is_query: Column, k: int) -> tuple[DataFrame, DataFrame, int]:
    """Queries and the vectors that can matter to them, both by ``group``, ``part`` and ``chunk``, and the vectors' width."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()
    width = (vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    pivots = _matrix(sample.column("vector").combine_chunks(), width)

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = _squares(_matrix(batch.column("vector"), width)).max(initial=0)
            yield pa.RecordBatch.from_arrays([pa.array([float(top)])], ["top"])

    reach = vectors.mapInArrow(longest, "top double").agg(F.max("top")).first()[0] or 0.0

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(reach - _squares(x), 0))])

    pivots = lifted(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            x *= np.sqrt(reach / np.maximum(_squares(x), 1))[:, None]
            apart = _distances(np.column_stack([x, np.zeros(len(x))]), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(apart.min(axis=1))],
                ["id", "vector", "cell", "far"])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.empty((0, len(pivots)))
        for batch in batches:
            near = np.sort(np.vstack([near, _distances(lifted(_matrix(batch.column("vector"), width)), pivots)]), axis=0)[:k + 1]
        cell = np.tile(np.arange(len(pivots), dtype=np.int32), len(near))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(near.ravel())], ["cell", "far"])

    queries = vectors.where(is_query).mapInArrow(place, "id long, vector binary, cell int, far double")
    cells = queries.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).orderBy("cell").toPandas()
    # The k-th neighbour's bound takes one vector more, since a query isn't its own neighbour.
    place_in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    bound = vectors.mapInArrow(nearest, "cell int, far double").withColumn("n", place_in_cell).where(F.col("n") == k + 1).toPandas()
    bound = dict(zip(bound["cell"], bound["far"]))
    slack = 1e-6 * (1 + np.sqrt(reach))  # distances are rounded, scores are not
    limits = np.array([bound.get(cell, np.inf) + 2 * far + slack for cell, far in zip(cells["cell"], cells["far"])])
    centres = pivots[cells["cell"].to_numpy(int)]

    def wanted(batch: pa.RecordBatch) -> np.ndarray:
        return _distances(lifted(_matrix(batch.column("vector"), width)), centres) <= limits

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, total = np.zeros((len(limits), len(limits))), 0
        for batch in batches:
            wants = wanted(batch).astype(float)
            both, total = both + wants.T @ wants, total + len(wants)
        a, b = np.nonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(a, -1)), pa.array(np.append(b, -1)), pa.array(np.append(both[a, b], total).astype(np.int64))], ["a", "b", "n"])

    counted = vectors.mapInArrow(overlaps, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    shared, total = np.zeros((len(limits), len(limits)), np.int64), int(counted.loc[counted["a"] < 0, "n"].sum())
    counted = counted[counted["a"] >= 0]
    shared[counted["a"].to_numpy(int), counted["b"].to_numpy(int)] = counted["n"]
    group = np.array(_grouped(shared, total), int)
    groups = int(group.max(initial=-1)) + 1

    block = max(1, BLOCK_BYTES // (8 * max(width, 1)))
    blocks = lambda sizes: [max(1, -(-min(total, int(sizes[group == g].sum())) // block)) for g in range(groups)] or [1]
    parts, chunks = blocks(cells["n"].to_numpy()), blocks(shared.diagonal())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wants = wanted(batch)
            rows, to = np.nonzero(np.column_stack([wants[:, group == g].any(axis=1) for g in range(groups)])) if groups else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "vector")] + [pa.array(to, pa.int32())],
                ["id", "vector", "group"])

    of_cell = dict(zip(cells["cell"].tolist(), group.tolist())) or {0: 0}
    own = F.element_at(F.create_map(*[F.lit(x) for pair in of_cell.items() for x in pair]), F.col("cell"))
    size = lambda sizes: F.element_at(F.array(*map(F.lit, sizes)), F.col("group") + 1)
    some = lambda sizes, salt: F.pmod(F.xxhash64("id", F.lit(salt)), size(sizes)).cast("int")
    each = lambda sizes: F.explode(F.sequence(F.lit(0), size(sizes) - 1))
    asked = queries.select("id", "vector", own.alias("group")).withColumn("part", some(parts, 0)).withColumn("chunk", each(chunks))
    offered = vectors.mapInArrow(send, "id long, vector binary, group int").withColumn(
        "part", each(parts)).withColumn("chunk", some(chunks, 1))
    return asked, offered, width


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query its ``k`` best other rows of ``quantise``'s result.

    Ties go to the smaller id.
    """
    asked, offered, width = deal(cut_lineage(vectors), is_query, k)
    keys = ["group", "part", "chunk"]
    local = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        lambda own, others: _best(own, others, width, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Group documents whose word shingles overlap by a given Jaccard share, exactly.

Two sets this similar differ in few shingles.  Shingles are hashed into more
segments than that, so some segments of the two sets must be equal, or differ
in one shingle at most.  Sets are split by size band, since the number of
differences depends on the sizes, and each set is indexed under its own band
and the one below.  For each band a cost estimate decides how many segments
are indexed as they are and how many with all their one-deletion neighbours:
small sets, whose segments would often be common lines, get neighbourhoods.
Of the plain segments, a set indexes those with the most infrequent shingles,
by an order that all sets share; as many as are needed for two similar sets to
meet.  So passages that many documents quote don't bring them together.

Sets that meet, even through others, form a candidate group.  Only these are
gathered, and all sets of a group that are alike in size are verified by
counting common shingles.  Large groups are split into blocks, and each pair of
blocks is a task, so no group is too large and no pair becomes a row.

Equal sets are one set throughout.  Shingles and sets are known by 64-bit
fingerprints.  A text without words is linked with nothing.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import free_name
from rowgate.llm.sieve import build_sieve, may_hold
from rowgate.llm.words import NON_BLANK, find_words, mix, slices
from rowgate.operators.identity import connected_components
from rowgate.workspace import cut_lineage

#: Index entries of one bucket task, at 12 bytes each.
ENTRIES_PER_TASK = 250_000
#: Shingles are counted in this many slots, as a power of two; the marks of frequent ones take a byte each.
SLOT_BITS = 20
#: Sets and shingles of one block of a candidate group.
SETS_PER_BLOCK = 1000
SHINGLES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class Threshold:
    """Similar means ``den * common >= num * united``."""

    num: int = 85
    den: int = 100

    def similar(self, common, sizes):
        """Whether sets with ``common`` shingles and ``sizes`` in sum are similar."""
        return (self.num + self.den) * common >= self.num * sizes

    def bands(self, largest: int) -> list[tuple[int, int]]:
        """Size ranges; a set's similar partners are in its own range or the next."""
        found, low = [], 1
        while low <= largest:
            found.append((low, max(low, low * self.den // self.num)))
            low = found[-1][1] + 1
        return found

    def most_apart(self, size: int) -> int:
        """Most differences between a set of up to ``size`` shingles and a similar, not smaller one."""
        return (self.den - self.num) * (size + size * self.den // self.num) // (self.num + self.den)


@dataclass(frozen=True)
class Scheme:
    """How one band's universe is cut: ``plain`` segments, of which ``kept`` are indexed, and ``near`` ones.

    A segment indexed with its one-deletion neighbours is twice as large and
    only fails to meet if two shingles differ in it.
    """

    plain: int
    kept: int
    near: int


_NORMAL = NormalDist()


@functools.cache
def allocate(size: int, apart: int, crowd: int) -> Scheme:
    """The cheapest cut for sets of ``size`` that differ in up to ``apart`` places, among ``crowd`` sets.

    The cost counts index entries and the unrelated sets expected in each
    entry's bucket, where about ten shingles of a text are common lines.  Plain
    segments draw a crowd only where fewer than ``kept`` hold anything else,
    whose expected number follows from the normal approximation.
    """
    common = min(0.5, 10 / size)
    best = None
    for near in range(apart // 2 + 2):
        kept = max(0, apart + 1 - 2 * near)
        plain = kept + (kept + 1) // 2
        each = size / (plain + 2 * near)
        empty = math.exp(-each * (1 - common))
        spread = math.sqrt(plain * empty * (1 - empty)) or 1.0
        spare = (plain * (1 - empty) - kept) / spread
        crowded = spread * (_NORMAL.pdf(spare) - spare * _NORMAL.cdf(-spare)) if kept else 0
        cost = kept + crowd * crowded + near * (1 + 2 * each) * (1 + crowd * common ** max(2 * each - 1, 0))
        if best is None or cost < best[0]:
            best = cost, Scheme(plain, kept, near)
    return best[1]


@dataclass
class Sets:
    """Distinct shingles of some texts: fingerprints, their rows, sizes and a fingerprint of each set."""

    shingles: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    prints: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words: int) -> "Sets":
        found = find_words(texts, NON_BLANK)
        counts = found.per_row
        parts = []
        for size in {min(int(n), words) for n in np.unique(counts) if n}:
            hashes, firsts = found.windows(size)
            rows = found.rows[firsts]
            own = np.minimum(counts[rows], words) == size
            parts.append((hashes[own], rows[own]))
        shingles = np.concatenate([p[0] for p in parts] or [np.empty(0, np.uint64)])
        rows = np.concatenate([p[1] for p in parts] or [np.empty(0, np.int64)])
        order = np.lexsort((shingles, rows))
        shingles, rows = shingles[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        shingles, rows = shingles[new], rows[new]
        sizes = np.bincount(rows, minlength=len(texts))
        sums = _sum_by(rows, mix(shingles + np.uint64(1)), len(texts))
        return cls(shingles, rows, sizes, mix(sums + sizes.astype(np.uint64)).view(np.int64))

    def take(self, rows: np.ndarray) -> "Sets":
        place = np.full(len(self.sizes), -1)
        place[rows] = np.arange(len(rows))
        own = place[self.rows] >= 0
        return Sets(self.shingles[own], place[self.rows[own]], self.sizes[rows], self.prints[rows])


def _sum_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by group, modulo 2**64."""
    low = np.bincount(groups, (values & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    return low + (np.bincount(groups, (values >> np.uint64(32)).astype(float), n).astype(np.uint64) << np.uint64(32))


def slots(shingles: np.ndarray) -> np.ndarray:
    """The slot in which each shingle is counted."""
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def index_entries(sets: Sets, threshold: Threshold, crowd: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(signature, row)`` under which similar sets are sure to meet.

    ``common`` marks the slots of frequent shingles (see :func:`frequent_shingles`).
    """
    signatures, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for number, (low, high) in enumerate(threshold.bands(int(sets.sizes.max(initial=0)))):
        apart = threshold.most_apart(high)
        members = np.flatnonzero((sets.sizes >= low) & (sets.sizes * threshold.num <= high * threshold.den))
        if not apart or not len(members):
            continue  # such sets are similar only if equal
        scheme, own = allocate(high, apart, crowd), sets.take(members)
        width = scheme.plain + scheme.near
        slot = (mix(own.shingles + np.uint64(2)) % np.uint64(scheme.plain + 2 * scheme.near)).astype(np.int64)
        segment = np.where(slot < scheme.plain, slot, scheme.plain + (slot - scheme.plain) // 2)
        cell = own.rows * width + segment
        values = mix(own.shingles + np.uint64(3))
        sums = _sum_by(cell, values, len(members) * width)
        tag = mix(np.arange(width, dtype=np.uint64) + np.uint64(number << 32))
        if scheme.kept:
            telling = cell[~common[slots(own.shingles)]]
            filled = np.minimum(np.bincount(telling, minlength=len(sums)), 255).astype(np.uint64)
            by_row = (mix(sums + np.tile(tag, len(members))) >> np.uint64(8)) | (np.uint64(255) - filled) << np.uint64(56)
            by_row = by_row.reshape(-1, width)[:, :scheme.plain]
            signatures.append(np.partition(by_row, scheme.kept - 1, axis=1)[:, :scheme.kept].ravel())
            rows.append(np.repeat(members, scheme.kept))
        if scheme.near:
            one = segment >= scheme.plain
            whole = (np.arange(len(members))[:, None] * width + np.arange(scheme.plain, width)).ravel()
            signatures.append(np.concatenate([mix(sums[whole] + tag[whole % width]),
                                              mix(sums[cell[one]] - values[one] + tag[segment[one]])]))
            rows.append(members[np.concatenate([whole // width, own.rows[one]])])
    return mix(np.concatenate(signatures)), np.concatenate(rows)


def link_sets(shingles: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each set the first set of its group, by counting common shingles of all pairs that may matter."""
    n = len(shingles)
    sizes = np.array(list(map(len, shingles)), np.int64)
    _, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    holders, often = owners[order], np.bincount(codes)
    starts = np.cumsum(often) - often
    bounds = np.append(0, np.cumsum(sizes))
    group = np.arange(n)
    # Sets with the most common shingles first: they tend to link whole groups at once.
    for one in np.argsort(-np.add.reduceat(often[codes], bounds[:-1]), kind="stable"):
        own = codes[bounds[one]:bounds[one + 1]]
        own = own[often[own] > 1]
        counts = often[own]
        at = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
        common = np.bincount(holders[at], minlength=n)
        common[one] = sizes[one]
        linked = np.unique(group[threshold.similar(common, sizes + sizes[one])])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
            if not group.any():
                break
    return group


def frequent_shingles(source: DataFrame, words: int) -> np.ndarray:
    """Marks of the slots that hold far more of all texts' shingles than the average slot.

    They only guide which segments are indexed; similar sets meet with any marks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount(slots(find_words(part.column("text"), NON_BLANK).windows(words)[0]), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "often"])

    counts = cut_lineage(source.select("text").mapInArrow(count, "slot int, often long").groupBy("slot").agg(
        F.sum("often").alias("often")))
    mean = (counts.agg(F.sum("often")).first()[0] or 0) / (1 << SLOT_BITS)
    marks = np.zeros(1 << SLOT_BITS, bool)
    marks[counts.where(F.col("often") > 4 * mean + 16).select("slot").toArrow().column("slot").to_numpy()] = True
    return marks


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that meet in a bucket, each with the smallest one there."""
    signatures, prints = [], []
    for batch in batches:
        signatures += [np.frombuffer(x, np.uint32) for x in batch.column("signatures").to_pylist()]
        prints += [np.frombuffer(x, np.int64) for x in batch.column("prints").to_pylist()]
    signature, own = np.concatenate(signatures), np.concatenate(prints)
    order = np.lexsort((own, signature))
    signature, own = signature[order], own[order]
    first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    least = np.repeat(own[first], np.diff(np.append(first, len(own))))
    met = own != least
    pairs = np.unique(np.stack([own[met], least[met]], axis=1), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["print", "least"])


def _groups(links: DataFrame) -> DataFrame:
    """``(print, group)`` of all sets in ``(print, least)`` links."""
    both = links.select(F.explode(F.array("print", "least")).alias("node"), F.col("least").alias("key")).distinct()
    both = cut_lineage(both)
    found = connected_components(both.select("node").distinct(), both)
    return cut_lineage(found.select(F.col("node").alias("print"), F.col("component").alias("group")))


def group_similar(docs: DataFrame, *, words: int = 5, threshold: Threshold = Threshold(80, 100), key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``(key, n_shingles, component)`` for every document.

    ``component`` is the smallest key that links of similar documents lead to.
    Shingles are runs of ``words`` words; a shorter text is one shingle.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = Sets.of(part.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sets.sizes), pa.array(sets.prints, mask=sets.sizes == 0)],
                ["key", "n_shingles", "print"])

    measured = cut_lineage(source.mapInArrow(measure, "key long, n_shingles long, print long"))
    distinct = measured.where("print is not null").groupBy("print").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"))
    crowd, total, largest = distinct.agg(
        F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0)), F.coalesce(F.max("n_shingles"), F.lit(1))).first()
    buckets = total // (2 * ENTRIES_PER_TASK) + 1
    common = docs.sparkSession.sparkContext.broadcast(frequent_shingles(source, words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = Sets.of(part.column("text"), words)
            sets = sets.take(np.unique(sets.prints, return_index=True)[1])
            signatures, rows = index_entries(sets, threshold, 1 << crowd.bit_length(), common.value)
            bucket = (signatures >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            short, prints = signatures[order].astype(np.uint32), sets.prints[rows[order]]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int64()),
                pa.array([short[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
                pa.array([prints[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
            ], ["bucket", "signatures", "prints"])

    entries = source.mapInArrow(index, "bucket long, signatures binary, prints binary")
    met = entries.groupBy("bucket").applyInArrow(
        lambda table: pa.Table.from_batches(_buckets(iter(table.to_batches()))), "print long, least long")
    candidates = _groups(met)

    sieve = build_sieve(candidates, "print")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = Sets.of(part.column("text"), words)
            rows = np.flatnonzero((sets.sizes > 0) & may_hold(sieve.value, sets.prints))
            rows = rows[np.unique(sets.prints[rows], return_index=True)[1]]
            bounds = np.append(0, np.cumsum(sets.sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.prints[rows]),
                 pa.array([sets.shingles[bounds[r]:bounds[r + 1]].tobytes() for r in rows], pa.binary())],
                ["print", "shingles"])

    # Similar sets are in the same size band or in neighbouring ones, so each set joins its own and the one below.
    highs = [high for _, high in threshold.bands(largest)]
    size, band = F.col("n_shingles"), F.size(F.filter(F.array(*map(F.lit, highs)), lambda high: high < F.col("n_shingles")))
    below = F.element_at(F.array(*map(F.lit, highs)), F.greatest("band", F.lit(1)))
    reaches = (F.col("band") > 0) & (size * threshold.num <= below * threshold.den)
    members = (candidates.join(distinct.select("print", "n_shingles"), "print").withColumn("band", band)
               .withColumn("band", F.explode(F.when(reaches, F.array(F.col("band"), F.col("band") - 1))
                                             .otherwise(F.array("band")))))
    blocks = members.groupBy("group", "band").agg(F.count("*").alias("sets"), F.greatest(
        F.ceil(F.count("*") / SETS_PER_BLOCK), F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK)).alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != block) | (F.col("blocks") == 1))
    tasks = members.join(blocks.where("sets > 1"), ["group", "band"]).withColumn("other", F.explode(others)).select(
        "print", "group", "band", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))
    dealt = source.mapInArrow(gather, "print long, shingles binary").dropDuplicates(["print"]).join(tasks, "print")

    def verify(table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy()
        group = link_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], threshold)
        linked = group != np.arange(len(group))
        return pa.table({"print": prints[linked], "least": prints[group[linked]]})

    links = dealt.groupBy("group", "band", "low", "high").applyInArrow(verify, "print long, least long")
    linked = distinct.join(_groups(links), "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = linked.groupBy("group").agg(F.min("key").alias("component"))
    found = linked.join(least, "group").select("print", "component")
    return measured.join(found, "print", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component"))


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest key; all columns stay.

    Rows that repeat a key are one document.
    """
    own = free_name(docs, "dropped_key")
    dropped = group_similar(docs, key=key, **options).where(F.col(key) != F.col("component")).select(F.col(key).alias(own))
    return docs.join(dropped, docs[key] == dropped[own], "left_anti")

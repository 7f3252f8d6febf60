"""Find and remove benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item (or the whole
item, if it is shorter) is normalised and hashed.  The hash set is broadcast,
document windows are scanned against it, and every hit is verified by its
words before it counts.  A benchmark with more windows than one broadcast may
hold is scanned block by block, so its size is never limited.

Missing texts and texts without words have no windows.  Items without an id
still mark words, but are not listed.  Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.columns import free_name
from rowgate.llm.words import ALPHANUMERIC, Words, find_words, slices
from rowgate.workspace import cut_lineage

#: Most benchmark windows in one broadcast, about 200 MB in a Python worker.
WINDOWS_PER_BROADCAST = 500_000

OVERLAP_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("rest", T.StringType()),
])
_OVERLAP_ARROW = pa.struct([
    ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
    ("rest", pa.string()),
])


def _phrase(words: Words, first: int, size: int) -> bytes:
    """The normalised words of one window, joined by single blanks."""
    return b" ".join(words.data[words.starts[i]:words.ends[i]].tobytes().lower() for i in range(first, first + size))


def benchmark_windows(benchmark: DataFrame, window: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of all items: ``(hash, size, phrase, item)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = find_words(part.column("text"), ALPHANUMERIC)
            counts = words.per_row
            rows = []
            for size in {min(int(n), window) for n in counts if n}:
                hashes, firsts = words.windows(size)
                for h, first in zip(hashes.view(np.int64).tolist(), firsts.tolist()):
                    row = int(words.rows[first])
                    if size == min(counts[row], window):
                        rows.append((h, size, _phrase(words, first, size), part.column("item")[row].as_py()))
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.string()),
            ], ["hash", "size", "phrase", "item"])

    source = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return source.mapInArrow(cut, "hash long, size int, phrase binary, item string").distinct()


class _Known:
    """One block of benchmark windows, ready for scanning."""

    def __init__(self, table: pa.Table):
        self.items: dict[tuple[int, bytes], set[str]] = {}
        hashes: dict[int, set[int]] = {}
        for h, size, phrase, item in zip(*(table.column(c).to_pylist() for c in ("hash", "size", "phrase", "item"))):
            self.items.setdefault((size, phrase), set()).update([item] if item is not None else [])
            hashes.setdefault(size, set()).add(h)
        self.hashes = {size: np.sort(np.fromiter(hs, np.int64, len(hs)).view(np.uint64)) for size, hs in hashes.items()}
        self.sieve = {}
        for size, known in self.hashes.items():
            self.sieve[size] = np.zeros(1 << 22, bool)
            self.sieve[size][known >> np.uint64(42)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, size and items of every verified window."""
        for size, known in self.hashes.items():
            hashes, firsts = words.windows(size)
            maybe = np.flatnonzero(self.sieve[size][hashes >> np.uint64(42)])
            found = known[np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)] == hashes[maybe]
            for first in firsts[maybe[found]].tolist():
                items = self.items.get((size, _phrase(words, first, size)))
                if items is not None:
                    yield first, size, items


def _without(words: Words, row: int, hit: np.ndarray) -> str:
    """The row's text without its stretches of hit words."""
    text = words.data[words.offsets[row]:words.offsets[row + 1]]
    keep = np.ones(len(text), bool)
    breaks = np.flatnonzero(np.diff(hit) > 1)
    for a, b in zip(hit[np.r_[0, breaks + 1]], hit[np.r_[breaks, len(hit) - 1]]):
        keep[words.starts[a] - words.offsets[row]:words.ends[b] - words.offsets[row]] = False
    return text[keep].tobytes().decode("utf-8", "replace")


def _scan(known, columns: list[str], text: str, column: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = find_words(part.column(text), ALPHANUMERIC)
            hits: dict[int, tuple[set[int], set[str]]] = {}
            for first, size, items in known.value.hits(words):
                marked, names = hits.setdefault(int(words.rows[first]), (set(), set()))
                marked.update(range(first, first + size))
                names.update(items)
            before = part.column(column).to_pylist() if column in part.schema.names else None
            starts = np.searchsorted(words.rows, np.arange(part.num_rows))
            out = []
            for row, n in enumerate(words.per_row.tolist()):
                marked, names = hits.get(row, (set(), set()))
                if before:
                    marked |= {int(starts[row]) + i for i in before[row]["hit_words"]}
                    names |= set(before[row]["items"])
                hit = np.array(sorted(marked), np.int64)
                out.append({
                    "n_words": n, "hit_words": (hit - starts[row]).tolist(), "items": sorted(names),
                    "rest": _without(words, row, hit) if marked else None,
                })
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(out, _OVERLAP_ARROW)], [*columns, column])
    return scan


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, text: str = "text",
                  column: str = "overlap", keep_text: bool = True,
                  per_broadcast: int = WINDOWS_PER_BROADCAST) -> DataFrame:
    """Add the struct ``column`` to every document; a column of that name is replaced.

    Its fields: ``n_words``; ``hit_words``, the positions of words inside a
    benchmark window; ``items``, the ids whose windows occur, sorted; ``rest``,
    the text without the hit stretches, NULL if there are none.
    """
    spark = docs.sparkSession
    docs = docs.drop(column)
    windows = benchmark_windows(benchmark, window)
    found = windows.limit(per_broadcast + 1).toArrow()
    if found.num_rows <= per_broadcast:
        blocks = iter([found])
    else:
        windows = cut_lineage(windows)
        n = -(-2 * windows.count() // per_broadcast)
        blocks = (windows.where(F.pmod(F.xxhash64("phrase"), F.lit(n)) == i).toArrow() for i in range(n))
    marked = docs
    for i, block in enumerate(blocks):
        if i:  # one block in memory at a time
            marked = cut_lineage(marked)
        fields = [f for f in marked.schema if f.name != column]
        marked = marked.mapInArrow(
            _scan(spark.sparkContext.broadcast(_Known(block)), [f.name for f in fields], text, column),
            T.StructType([*fields, T.StructField(column, OVERLAP_TYPE)]))
    return marked if keep_text else marked.drop(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, cut: bool = False) -> DataFrame:
    """Documents free of benchmark windows, with the columns they came with.

    A document that holds a window is dropped, or with ``cut`` loses only the
    stretches inside windows.
    """
    column = free_name(docs, "overlap")
    marked = mark_overlaps(docs, benchmark, window=window, column=column)
    if not cut:
        return marked.where(F.size(f"{column}.hit_words") == 0).select(*docs.columns)
    return marked.withColumn("text", F.coalesce(f"{column}.rest", "text")).select(*docs.columns)

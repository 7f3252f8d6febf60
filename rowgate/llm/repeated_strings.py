"""Remove every byte that lies in a long string which also starts earlier in the corpus.

As in building a suffix array by prefix doubling, positions are ranked by ever
longer prefixes and drop out once their rank is unique:

1. Of any neighbouring positions, the one with the lowest fingerprint of half
   the length is ranked by it.  Strings that are equal choose the same one, so
   a string without a copy drops out here, with all that share its choice.
2. Positions that share a choice form a run.  The pairs of ranks at its first
   and last position and half a length on tell runs apart.  All copies of a run
   but the first repeat it as a whole.
3. First copies of runs that only partly agree are ranked position by position,
   by the pair of ranks there and half a length on, which is past the threshold.

Ranks are fingerprints of 64 bits, so no task needs the ranks of another.  Texts
count as UTF-8 bytes, and a cut may fall inside a character.  "Earlier" means a
smaller key, or the same text further left.  Missing and empty texts have no
strings.  Rows with equal keys count as one text and don't remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.columns import free_name
from rowgate.llm.sieve import build_sieve, may_hold
from rowgate.llm.words import mix, slices, text_buffers
from rowgate.workspace import scratch_path

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes ranked at once, so that the working arrays stay in the processor's cache.
PIECE = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _shift(size: int) -> np.uint64:
    return np.uint64(pow(_BASE, size, 1 << 64))


def _pairs(ranks: np.ndarray, more: np.ndarray, size: int) -> np.ndarray:
    """Ranks of longer strings, from those of their first part and of the ``size`` bytes behind it."""
    return ranks * _shift(size) + more


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of ``length`` bytes from every position on, by doubling."""
    ranks, size, found, done = _VALUES[data], 1, None, 0
    while True:
        if length & size:
            found = ranks if found is None else _pairs(found[:max(0, len(ranks) - done)], ranks[done:], size)
            done += size
        if 2 * size > length:
            return found
        ranks = _pairs(ranks[:-size], ranks[size:], size)
        size *= 2


class Runs(NamedTuple):
    """Runs of positions with a common choice, by their place in the data."""

    first: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    whole: np.ndarray


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start, end and inner text ends of pieces to rank; only a text's own length decides where it is cut."""
    row, n = 0, len(offsets) - 1
    while row < n:
        start = int(offsets[row])
        upto = max(row + 1, int(np.searchsorted(offsets, start + PIECE, "right")) - 1)
        end = int(offsets[upto])
        if upto > row + 1 or end - start <= PIECE:
            yield start, end, offsets[row + 1:upto + 1] - start
        else:
            for at in range(start, end - length + 1, PIECE):
                until = min(at + PIECE + length - 1, end)
                yield at, until, np.array([until - at])
        row = upto


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    half, found = length // 2, []
    for start, end, ends in _pieces(offsets, length):
        if end - start < length:
            continue
        ranks = prefix_ranks(data[start:end], half)
        lowest = (ranks * np.uint64(0xBF58476D1CE4E5B9)) & ~_PLACE | np.arange(len(ranks), dtype=np.uint64)
        near, span = length - half + 1, 1
        while 2 * span <= near:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < near:
            lowest = np.minimum(lowest[:span - near], lowest[near - span:])
        chosen = (lowest & _PLACE).astype(np.int32)
        for text_end in ends.tolist():
            chosen[max(0, text_end - length + 1):text_end] = -1  # these strings would leave their text
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        last = np.append(first[1:], len(chosen)) - 1
        inside = chosen[first] >= 0
        first, last = first[inside], last[inside]
        at = chosen[first]
        full = lambda places: _pairs(ranks[places], ranks[places + half], half)
        shape = (last - first << 10 | at - first).astype(np.uint64)
        found.append((first + start, last + start, mix(ranks[at]), mix(mix(full(first) + shape) + full(last))))
    columns = zip(*found) if found else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)] * 2
    first, last, rank, whole = (np.concatenate(c) if found else c for c in columns)
    # Two filters of 24 bits make use of 48.
    return Runs(first, last, (rank >> np.uint64(16)).view(np.int64), whole.view(np.int64))


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` as written to the shared folder: compressed, and safe from lost executors."""
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _per_row(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def _in_data(lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Places within texts, a list for each row, as places in the data."""
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(offsets[:-1], _per_row(lists))


def _cut(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The bytes of each row that stay, and the spans that go."""
    stay = np.append(0, np.cumsum(~gone))[offsets]
    kept = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(stay.astype(np.int32)), pa.py_buffer(data[~gone])])
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    closes = gone.copy()
    closes[:-1] &= ~gone[1:]
    full = offsets[:-1][np.diff(offsets) > 0]  # a span ends with its text
    opens[full] = gone[full]
    closes[full[1:] - 1] = gone[full[1:] - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    start = offsets[np.searchsorted(offsets, first, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(first - start), pa.array(last + 1 - start)], fields=list(SPANS.value_type))
    return kept, pa.ListArray.from_arrays(pa.array(np.searchsorted(first, offsets).astype(np.int32)), spans)


def drop_repeated_strings(docs: DataFrame, *, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                          kept: str = "kept", removed: str = "removed") -> DataFrame:
    """All documents with the bytes that stay in ``kept`` and the spans of bytes that go in ``removed``."""
    if length % 2 or length < 4:
        raise ValueError("the length must be even and at least 4")
    docs, spark = docs.drop(kept, removed), docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    kind = source.schema["key"].dataType.simpleString()

    def first_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(find_runs(*text_buffers(part.column("text")), length).rank)], ["rank"])

    again = source.select("text").mapInArrow(first_ranks, "rank long").groupBy("rank").count().where("count > 1")
    again = _stored(spark, again.select("rank", F.shiftright("rank", 24).alias("upper")), "ranks")
    lower, upper = build_sieve(again, "rank"), build_sieve(again, "upper")

    def may_repeat(runs: Runs) -> np.ndarray:
        return may_hold(lower.value, runs.rank) & may_hold(upper.value, runs.rank >> 24)

    def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_buffers(part.column("text"))
            runs = find_runs(data, offsets, length)
            runs = Runs(*(c[may_repeat(runs)] for c in runs))
            rows = np.searchsorted(offsets, runs.first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.rank), pa.array(runs.whole), part.column("key").take(pa.array(rows)),
                 pa.array(runs.first - offsets[rows]), pa.array((runs.last - runs.first).astype(np.int32))],
                ["rank", "whole", "key", "at", "more"])

    runs = source.mapInArrow(repeated_runs, f"rank long, whole long, key {kind}, at long, more int")
    runs = _stored(spark, runs.groupBy("rank", "whole").agg(F.min(F.struct("key", "at", "more")).alias("first")), "runs")
    partly = runs.groupBy("rank").count().where("count > 1").select("rank", F.lit(True).alias("partly"))
    firsts = runs.join(partly, "rank", "left").select("first.*", F.col("partly").isNotNull().alias("partly"))
    firsts = _stored(spark, firsts.groupBy("key").agg(
        F.collect_list(F.when(~F.col("partly"), F.col("at"))).alias("alone"),
        F.collect_list(F.when(F.col("partly"), F.struct("at", "more"))).alias("partly")), "first-runs")

    def single_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_buffers(part.column("text"))
            spans = part.column("partly")
            rows = np.repeat(np.arange(len(spans)), _per_row(spans))
            spans = spans.flatten()
            first, more = (spans.field(name).to_numpy() for name in ("at", "more"))
            rows = np.repeat(rows, more + 1)
            at = np.arange(len(rows)) + np.repeat(first - np.append(0, np.cumsum(more + 1))[:-1], more + 1)
            places, full = at + offsets[rows], np.empty(len(rows), np.uint64)
            for start in range(0, len(data), PIECE):
                here = (places >= start) & (places < start + PIECE)
                if here.any():
                    ranks, own = prefix_ranks(data[start:start + PIECE + length - 1], length // 2), places[here] - start
                    full[here] = mix(_pairs(ranks[own], ranks[own + length // 2], length // 2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.view(np.int64)), part.column("key").take(pa.array(rows)), pa.array(at)], ["rank", "key", "at"])

    partly = firsts.where(F.size("partly") > 0).select(F.col("key").alias("own"), "partly")
    hashed = build_sieve(partly.select(F.xxhash64("own").alias("hash")), "hash")

    def may_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # spares the texts without such runs the shuffle
            yield batch.filter(pa.array(may_hold(hashed.value, batch.column("hash").to_numpy()))).drop_columns(["hash"])

    checked = source.withColumn("hash", F.xxhash64("key")).mapInArrow(may_join, source.schema)
    single = checked.join(partly, F.col("key").eqNullSafe(F.col("own"))).select("key", "text", "partly").mapInArrow(single_positions, f"rank long, key {kind}, at long")
    single = single.groupBy("rank").agg(F.min(F.struct("key", "at")).alias("first")).select("first.*")
    single = single.groupBy("key").agg(F.collect_list("at").alias("single"))

    names = [free_name(docs, name) for name in ("own_key", "alone", "single")]
    first = firsts.select("key", "alone").join(single.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own")), "left")
    first = first.select(*(F.col(c).alias(name) for c, name in zip(("key", "alone", "single"), names)))
    joined = docs.join(first, docs[key].eqNullSafe(first[names[0]]), "left").drop(names[0])

    columns = [*docs.columns, kept, removed]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            data, offsets = text_buffers(part.column(text))
            runs = find_runs(data, offsets, length)
            alone, single = (_in_data(part.column(name), offsets) for name in names[1:])
            wanted = may_repeat(runs) & ~np.isin(runs.first, alone)
            change = np.zeros(len(data) + 1, np.int32)
            change[runs.first[wanted]] += 1
            np.subtract.at(change, runs.last[wanted] + 1, 1)
            repeats = np.cumsum(change[:-1]) > 0
            repeats[single] = False
            # A byte goes if one of the strings that cover it repeats.
            before = np.append(0, np.cumsum(repeats))
            gone = before[1:] > before[np.maximum(np.arange(len(data)) - length + 1, 0)]
            cuts = _cut(data, offsets, gone)
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns(names[1:]).columns, *cuts], columns)

    fields = [T.StructField(f.name, f.dataType) for f in docs.schema]
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    return joined.mapInArrow(cut, T.StructType(
        [*fields, T.StructField(kept, T.BinaryType()), T.StructField(removed, T.ArrayType(span))]))

"""Remove passages of whole sentences that occur earlier in the corpus.

From every sentence on, the run of sentences that first reaches 25 words is
hashed.  Where a run occurs earlier, by key and place, its sentences are removed;
words are compared without case.  A first copy is never cut: sentences that
belong to the first place of a repeated run stay, even if another repeated run
overlaps them.

A sentence ends with ``.``, ``!`` or ``?`` or with its line.  One of over 40 words,
as in text without such marks, is also cut after words that their own
fingerprints choose, so that all copies of a passage are cut alike.  A long
sentence may be a run by itself; shorter repeats, like a common line, stay.

Missing and empty texts have no words.  Repeated rows of one key count as the
same text and don't remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.columns import free_name
from rowgate.llm.sieve import build_sieve, may_hold
from rowgate.llm.words import NON_BLANK, Words, find_words, mix, powers, slices
from rowgate.workspace import cut_lineage

#: Words that a run of sentences has at least.
LEAST_WORDS = 25
#: Words of a sentence that is cut further, and one in how many words then ends a part.
LONG_SENTENCE, PART = 40, 4
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_MARKS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
#: Quotes and brackets that may follow the mark.
_CLOSING = np.isin(np.arange(256), [ord(c) for c in "\"')]"])


def sentence_ends(found: Words) -> np.ndarray:
    """For each word, whether a sentence or a part of a long one ends with it."""
    n = len(found.hashes)
    if not n:
        return np.empty(0, bool)
    last = found.data[found.ends - 1]
    before = found.data[np.maximum(found.ends - 2, found.starts)]
    ends = _MARKS[last] | _CLOSING[last] & _MARKS[before]
    ends[:-1] |= found.rows[1:] != found.rows[:-1]
    ends[-1] = True
    lines = np.cumsum(np.append(0, found.data == 10))
    ends[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
    closes = np.flatnonzero(ends)
    lengths = np.diff(closes, prepend=-1)
    return ends | (np.repeat(lengths, lengths) > LONG_SENTENCE) & (found.hashes % np.uint64(PART) == 0)


def sentence_runs(found: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first word and end of the run of sentences from each sentence on that first has ``least`` words."""
    closes = np.flatnonzero(sentence_ends(found)) + 1
    first = np.append(0, closes)[:-1]
    at = np.searchsorted(closes, first + least)
    inside = at < len(closes)
    first, end = first[inside], closes[at[inside]]
    inside = found.rows[first] == found.rows[end - 1]
    first, end = first[inside], end[inside]
    # Sums over all words before give those of any run; a factor makes up for where it starts.
    up, down = powers(len(found.hashes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(found.hashes * up[:-1], dtype=np.uint64))
    run = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
    return run.view(np.int64), first, end


def repeated_runs(docs: DataFrame, *, least: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs)``: for each document the repeated runs as words from ``at`` to ``end``, and which are ``first`` copies."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def runs(sieve=None) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found = find_words(part.column("text"), NON_BLANK)
                run, first, end = sentence_runs(found, least)
                if sieve is not None:
                    keep = may_hold(sieve.value, run)
                    run, first, end = run[keep], first[keep], end[keep]
                rows = found.rows[first]
                start = np.searchsorted(found.rows, rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run), part.column("key").take(pa.array(rows)), *(
                        pa.array((place - start).astype(np.int32)) for place in (first, end))], ["run", "key", "at", "end"])
        return source.mapInArrow(find, f"run long, key {kind}, at int, end int")

    place = F.struct("key", "at")
    firsts = runs().groupBy("run").agg(F.min(place).alias("place"), F.count("*").alias("n"))
    firsts = cut_lineage(firsts.where("n > 1").select("run", "place"))
    repeated = runs(build_sieve(firsts, "run")).join(firsts, "run").select(
        "key", F.struct("at", "end", place.eqNullSafe(F.col("place")).alias("first")).alias("run"))
    return repeated.groupBy("key").agg(F.collect_set("run").alias("runs"))


def removed_spans(runs: list[dict]) -> list[dict]:
    """The stretches of words that later copies cover and no first copy does."""
    gone = np.zeros(max(run["end"] for run in runs) + 1, bool)
    for run in sorted(runs, key=lambda run: run["first"]):
        gone[run["at"]:run["end"]] = not run["first"]
    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


def drop_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", column: str = "removed",
                           least: int = LEAST_WORDS) -> DataFrame:
    """All documents without their repeated passages, and in ``column`` the spans of words removed."""
    docs = docs.drop(column)
    own, starts = free_name(docs, "span_key"), free_name(docs, "span_runs")
    found = repeated_runs(docs, least=least, key=key, text=text).select(F.col("key").alias(own), F.col("runs").alias(starts))
    joined = docs.join(found, docs[key].eqNullSafe(found[own]), "left").drop(own)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            spans = [runs and removed_spans(runs) for runs in part.column(starts).to_pylist()]
            rows = [i for i, found in enumerate(spans) if found]
            texts = part.column(text).to_pylist()
            words = find_words(part.column(text).take(pa.array(rows, pa.int64())), NON_BLANK)
            for i, row in enumerate(rows):
                raw = texts[row].encode()
                first, last = np.searchsorted(words.rows, [i, i + 1])
                bounds = [*(words.starts[first:last] - words.offsets[i]).tolist(), len(raw)]
                kept, at = [], 0
                for span in spans[row]:
                    kept.append(raw[at:bounds[span["start"]]])
                    at = bounds[span["end"]]
                texts[row] = b"".join([*kept, raw[at:]]).decode()
            place = part.schema.get_field_index(text)
            part = part.set_column(place, text, pa.array(texts, part.schema.field(text).type))
            yield part.drop_columns([starts]).append_column(column, pa.array(spans, SPANS))

    fields = [T.StructField(f.name, f.dataType) for f in docs.schema]
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    return joined.mapInArrow(clean, T.StructType([*fields, T.StructField(column, T.ArrayType(span))]))

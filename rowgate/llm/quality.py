"""Score text quality by the votes of labelled nearest neighbours.

A document is described by the shapes of its words: letters, capitals, digits
and marks, without their number, alone and in pairs, and by how often words
repeat.  Latent semantic analysis of labelled documents turns the shape counts
into short vectors.  The labelled vectors are broadcast, every document is
compared with all of them by exact cosine products in blocks, and the nearest
ones vote with their label, weighted by similarity.

Training uses at most ``examples`` labelled documents, taken in hash order, so
the model has a fixed size; scoring covers every document whole.  A text
without words scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.columns import free_name
from rowgate.llm.words import NON_BLANK, Words, find_words, mix, slices, words_of_bytes

TERMS = 1024
EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
_BLOCK_ROWS = 1024


def _shape_classes() -> np.ndarray:
    """Bytes of a word by class: small letter, capital, digit; other ASCII marks stand for themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[97:123] = table[128:] = ord("a")
    table[65:91] = ord("A")
    table[48:58] = ord("0")
    return table


_CLASSES = _shape_classes()


def _shapes(words: Words) -> np.ndarray:
    """A fingerprint of each word's shape: its classes with runs collapsed."""
    classes = _CLASSES[words.data]
    keep = np.ones(len(classes), bool)
    keep[1:] = classes[1:] != classes[:-1]
    keep[words.starts] = True
    kept = np.append(0, np.cumsum(keep))
    table = np.where(NON_BLANK > 0, np.arange(1, 257), 0).astype(np.uint16)
    return words_of_bytes(classes[keep], kept[words.offsets], table).hashes


def shape_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed word shapes, shape pairs and repeated words: a row for each text."""
    words = find_words(texts, NON_BLANK)
    n = len(texts)
    shapes = _shapes(words)
    rows, pair = words.rows, words.rows[1:] == words.rows[:-1]
    follows = mix(shapes[1:] * np.uint64(31) + shapes[:-1])[pair]
    repeats = np.flatnonzero(pair & (words.hashes[1:] == words.hashes[:-1])) + 1
    terms = np.concatenate([shapes % np.uint64(TERMS - 1), follows % np.uint64(TERMS - 1),
                            np.full(len(repeats), TERMS - 1, np.uint64)]).astype(np.int64)
    owners = np.concatenate([rows, rows[1:][pair], rows[repeats]])
    counts = np.bincount(owners * TERMS + terms, minlength=n * TERMS).reshape(n, TERMS)
    return np.log1p(counts).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled latent vectors with the map that places new texts among them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> "NeighbourVote":
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        weighted = _unit(counts * weights)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        axes = axes[:, ::-1][:, :DIMENSIONS].copy()
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Weighted share of label 1 among each text's nearest neighbours."""
        counts = shape_counts(texts)
        out = np.zeros(len(counts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(counts) if k else 0, _BLOCK_ROWS):
            part = counts[at:at + _BLOCK_ROWS]
            likeness = _unit(_unit(part * self.weights) @ self.axes) @ self.vectors.T
            near = np.argpartition(likeness, len(self.labels) - k, axis=1)[:, len(self.labels) - k:]
            votes = np.maximum(np.take_along_axis(likeness, near, axis=1), 1e-3) ** 8
            share = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
            out[at:at + _BLOCK_ROWS] = np.where(part.any(axis=1), share, 0)
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", key: str = "doc_id",
                text: str = "text", examples: int = EXAMPLES) -> NeighbourVote:
    """Learn from at most ``examples`` labelled documents; rows without label, key or text don't count."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(examples))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
    found = source.join(F.broadcast(chosen), "key").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = shape_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("label").cast(pa.float64()), pa.array([row.tobytes() for row in counts], pa.binary())],
                ["label", "counts"])

    rows = found.mapInArrow(count, "label double, counts binary").limit(2 * examples).toArrow()
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, TERMS)
    order = np.lexsort(counts.T[:8])  # the same model, however rows arrive
    return NeighbourVote.fit(counts[order], rows.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: NeighbourVote, *, text: str = "text", column: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``column``, from 0 to 1, to the columns of ``docs`` or to those in ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in (docs.columns if keep is None else keep) if c != column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), pa.array(shared.value.score(part.column(text)))], [*names, column])

    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(column, T.DoubleType())])
    return docs.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: NeighbourVote, *, threshold: float = 0.7) -> DataFrame:
    """Documents that score at least ``threshold``, with the columns they came with."""
    column = free_name(docs, "score")
    return score_quality(docs, model, column=column).where(F.col(column) >= threshold).select(*docs.columns)

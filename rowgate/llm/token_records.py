"""Token-id files for training: framed binary records with an offset index.

Each document becomes one record, in ascending key order over all files unless told otherwise::

    8 bytes   payload length, little-endian
    4 bytes   masked checksum of those 8 bytes
    payload   8-byte key (the smallest integer stands for a missing key), then
              token ids of ``width`` bytes each, closed by the end id
    4 bytes   masked checksum of the payload
    1 byte    line feed

A checksum is CRC-32, rotated right by 15 bits plus a constant, so that a
checksum stored inside a payload doesn't check itself.  Files are written by
Spark's own writer, so a lost task leaves no half-written file and any storage
Spark knows will do.  ``index`` beside the files holds where each record
starts; a loader fetches single records from it in any order
(:func:`record_at`).

A missing or empty text gives a record with the end id alone.  Repeated rows
give repeated records.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm.words import hash_ranges, slices, text_buffers

#: A reader holds a whole file.
TEXT_BYTES_PER_FILE = 16 << 20
#: Text encoded at once; the working arrays take many times as much.
ENCODED_BYTES = 1 << 20
NO_KEY = -(1 << 63)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its closing line feed, which the writer adds."""
    size = len(payload).to_bytes(8, "little")
    sums = (struct.pack("<I", masked_checksum(part)) for part in (size, payload))
    return b"".join((size, next(sums), payload, next(sums)))


def read_frame(data: memoryview | bytes, at: int = 0) -> tuple[memoryview, int]:
    """The payload of the record at ``at`` and the position after it; damage raises ``ValueError``."""
    size, check = struct.unpack_from("<QI", data, at)
    if check != masked_checksum(data[at:at + 8]):
        raise ValueError(f"damaged record length at byte {at}")
    payload = memoryview(data)[at + 12:at + 12 + size]
    if len(payload) < size or struct.unpack_from("<I", data, at + 12 + size)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload, at + size + 17


def record_at(stream: BinaryIO, offset: int, length: int, width: int) -> tuple[int, np.ndarray]:
    """Key and token ids of one record, by its entry in the index."""
    stream.seek(offset)
    payload, _ = read_frame(stream.read(length))
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload[8:], f"<u{width}")


class TextEncoder:
    """Encodes texts with a tokenizer, remembering the ids of words it has met.

    Byte-level BPE never merges across the start of white space, so such a
    text may be encoded word by word.  Words are known by 64-bit fingerprints.
    Other tokenizers get whole texts.
    """

    #: Words remembered for good, about 15 MB; frequent words come among the first.
    REMEMBERED = 500_000

    #: An unbroken run of letters, with the blank before it.
    _LETTERS = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")

    def __init__(self, definition: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.type = f"<u{width}"
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts["model"]["type"] == "BPE" and not parts.get("normalizer") and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"]))
        reserved = "".join(t["content"] for t in parts["added_tokens"])
        self.closing = np.isin(np.arange(256), [ord(c) for c in ".,;:!?)*" if c not in reserved])
        # Fingerprints of known words in order; where each one's ids start in ``ids``, and how many there are.
        self.known, self.starts, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, self.type)
        self.plain = Tokenizer.from_str(json.dumps(parts | {"pre_tokenizer": None}))
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte
        # The byte alphabet: printable Latin-1 stands for itself, the other bytes follow from U+0100.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.alphabet = {b: 256 + i for i, b in enumerate(hidden)}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.type).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of new words, where each word's start and how many it has; plain letters skip the splitting step."""
        plain = np.fromiter((self._LETTERS.fullmatch(w) is not None for w in words), bool, len(words))
        parts, counts = [np.empty(0, self.type)], np.empty(len(words), np.int64)
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        for at in range(0, int(plain.sum()), 5000):
            part = order[at:min(at + 5000, int(plain.sum()))]
            split = [words[i].decode("latin-1").translate(self.alphabet) for i in part]
            done = self.plain.encode_batch_fast([split], is_pretokenized=True, add_special_tokens=False)
            parts.append(np.array(done[0].ids, self.type))
            ends = np.cumsum([len(words[i]) for i in part])
            counts[part] = np.diff(np.searchsorted(np.cumsum(self.bytes_of[parts[-1]]), ends) + 1, prepend=0)
        rest = order[int(plain.sum()):]
        for i, ids in zip(rest, self._encode([words[i].decode() for i in rest])):
            parts.append(np.frombuffer(ids, self.type))
            counts[i] = len(parts[-1])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts), starts, counts

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian integers; none for a missing text."""
        if not self.by_word:
            return self._encode([t or "" for t in texts.to_pylist()])
        data, offsets = text_buffers(texts)
        begins = _word_starts(data, offsets, self.closing)
        ends = np.append(begins[1:], len(data))[:len(begins)]
        word, distinct = pd.factorize(hash_ranges(data, begins, ends, _EVERY_BYTE))
        order = np.argsort(distinct)  # ascending fingerprints are found much faster
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        word, distinct = rank[word], distinct[order]
        first = np.empty(len(distinct), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        # Ids of this slice's words: those known, then the new ones.
        starts, counts = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        old, known_counts = place[~new], self.counts[place[~new]]
        before = np.cumsum(known_counts) - known_counts
        ids = self.ids[np.arange(known_counts.sum()) + np.repeat(self.starts[old] - before, known_counts)]
        starts[~new], counts[~new] = before, known_counts
        more, more_starts, counts[new] = self._encode_words([data[begins[i]:ends[i]].tobytes() for i in first[new]])
        starts[new] = more_starts + len(ids)
        ids = np.append(ids, more)
        if len(self.known) < self.REMEMBERED:
            self.known = np.insert(self.known, place[new], distinct[new])
            self.starts = np.insert(self.starts, place[new], more_starts + len(self.ids))
            self.counts = np.insert(self.counts, place[new], counts[new])
            self.ids = np.append(self.ids, more)
        own = counts[word]
        after = np.cumsum(own)
        shift = starts[word] - (after - own)
        out = ids[np.arange(after[-1] if len(after) else 0) + np.repeat(shift, own)]
        cuts = np.append(0, after)[np.searchsorted(begins, offsets)]
        return [out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


#: Values of the bytes for fingerprints that tell all texts apart.
_EVERY_BYTE = np.arange(1, 257, dtype=np.uint16)


def _word_starts(data: np.ndarray, offsets: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Where texts may be cut for encoding.

    At each text's start, where white space starts (unless the character before
    might itself be white space), and between an ASCII letter and ``closing`` punctuation.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    cut = blank.copy()
    cut[1:] &= ~(blank[:-1] | ((data[:-1] >= 28) & (data[:-1] <= 31)))
    cut[2:] &= data[:-2] != 0xC2  # U+0085, U+00A0
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)  # U+1680 to U+3000
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    cut[1:] |= letter[:-1] & closing[data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


@functools.cache
def _encoder(definition: str, width: int) -> TextEncoder:
    """One encoder for each worker process, so that later tasks know the words of earlier ones."""
    return TextEncoder(definition, width)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0,
                        key: str = "doc_id", text: str = "text", sort: bool = True) -> int:
    """Encode every text into record files under the new ``folder`` and index them.

    Records are in ascending key order or, without ``sort``, in that of ``docs``.
    Returns the bytes per token id: 2 if the vocabulary allows, else 4.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        encoder = _encoder(shared.value, width)
        end = end_id.to_bytes(width, "little")
        for part in slices(batches, "text", ENCODED_BYTES):
            keys = part.column("key").to_pylist()
            ids = encoder.encode(part.column("text"))
            frames = [frame(struct.pack("<q", NO_KEY if k is None else k) + own + end) for k, own in zip(keys, ids)]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source = source.withColumn("place", F.col("key") if sort else F.monotonically_increasing_id())
    ordered = source.repartitionByRange(size // TEXT_BYTES_PER_FILE + 1, "place").sortWithinPartitions("place")
    ordered.select("key", "text").mapInArrow(encode, "frame binary").select(F.col("frame").cast("string")).write.text(
        f"{folder}/records", lineSep="\n", compression="none")
    index_records(spark, folder, width).write.parquet(f"{folder}/index")
    return width


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")


def index_records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """``(file, offset, length, key, n_tokens, start)``; ``start`` counts the ids of all records before it."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # this process may have written records before
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    size, _ = struct.unpack_from("<QI", data, at)
                    key, n = struct.unpack_from("<q", data, at + 12)[0], (size - 8) // width
                    rows.append((at, size + 17, None if key == NO_KEY else key, n, before))
                    at, before = at + size + 17, before + n
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(rows), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                    ["file", "offset", "length", "key", "n_tokens", "start"])

    found = _files(spark, folder).mapInArrow(
        walk, "file string, offset long, length long, key long, n_tokens long, start long")
    # One row for each file.  Their numbers follow the order of the records; as text, 100000 would come before 99999.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("own")).select(
        F.col("file").alias("name"),
        (F.sum("own").over(Window.orderBy(number)) - F.col("own")).alias("before"))
    return found.join(files, found["file"] == files["name"]).select(
        "file", "offset", "length", "key", "n_tokens", (F.col("start") + F.col("before")).alias("start"))


def read_token_records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """``(file, offset, key, ids, ids_crc32)`` of all records, checksums verified.

    ``ids`` holds the little-endian bytes of the token ids; ``ids_crc32`` is
    the plain CRC-32 of the same ids at four bytes each.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # this process may have written records before
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    payload, after = read_frame(data, at)
                    key = struct.unpack_from("<q", payload)[0]
                    wide = np.frombuffer(payload[8:], f"<u{width}").astype("<u4")
                    rows.append((at, None if key == NO_KEY else key, bytes(payload[8:]), zlib.crc32(wide)))
                    at = after
                    if at == len(data) or len(rows) == 1000:
                        offsets, keys, ids, sums = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([path.as_py()] * len(rows), pa.string()), pa.array(offsets, pa.int64()),
                             pa.array(keys, pa.int64()), pa.array(ids, pa.binary()), pa.array(sums, pa.int64())],
                            ["file", "offset", "key", "ids", "ids_crc32"])
                        rows = []

    return _files(spark, folder).mapInArrow(
        decode, "file string, offset long, key long, ids binary, ids_crc32 long")


def write_and_verify(docs: DataFrame, folder: str, tokenizer_file: str, **options) -> DataFrame:
    """Write record files, read them back and return the index with each record's ``ids_crc32``."""
    spark = docs.sparkSession
    width = write_token_records(docs, folder, tokenizer_file, **options)
    read = read_token_records(spark, folder, width).select("file", "offset", "ids_crc32")
    return spark.read.parquet(f"{folder}/index").join(read, ["file", "offset"])

"""Find credentials in documents through a trigram index.

Each rule is a regular expression.  From its syntax tree come the trigrams
that any match must hold, as an OR of ANDs.  Tasks index the trigrams of their
documents, in blocks, intersect the postings as the rules ask and run a rule's
expression only over its candidates.  A rule without mandatory trigrams scans
every document of the block.

Missing texts count as empty.  Spans are code-point positions, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.words import slices, text_buffers


@dataclass(frozen=True)
class SecretRule:
    """A named expression; matches whose ``group`` is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0
    any_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               shortest=12, group=2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", shortest=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
#: Published shapes of further credentials.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("code_host", r"ghp_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
)


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which occurs whole in every match; empty if a match may lack any."""
    alternatives = []
    for runs in _literal_runs(parser.parse(pattern)):
        grams = frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2))
        if not grams:
            return []
        alternatives.append(grams)
    return list(dict.fromkeys(alternatives))


def _literal_runs(tree) -> list[list[str]]:
    """For each way through the expression, the literal runs on it; an empty string ends a run."""
    ways = [[""]]
    for kind, value in tree:
        if kind is op.LITERAL and value < 128:
            steps = [[chr(value).lower()]]
        elif kind is op.BRANCH:
            steps = [way for branch in value[1] for way in _literal_runs(branch)]
        elif kind is op.SUBPATTERN:
            steps = _literal_runs(value[3])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[:2] == (0, 1):
            steps = [[""], *_literal_runs(value[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            steps = [[*way, ""] if value[1] > 1 else way for way in _literal_runs(value[2])]
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            continue
        else:
            steps = [["", ""]]
        ways = [[*way[:-1], way[-1] + step[0], *step[1:]] for way in ways for step in steps]
    return ways


class _Block:
    """Inverted index of one block of documents, limited to the trigrams that rules ask for."""

    def __init__(self, texts: pa.Array, codes: dict[str, int], table: np.ndarray):
        data, offsets = text_buffers(texts)
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        gram = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) if len(low) > 2 else np.empty(0, np.uint32)
        at = np.flatnonzero(table[gram])
        row = np.searchsorted(offsets, at, "right") - 1
        whole = at + 3 <= offsets[row + 1]
        pairs = np.unique(gram[at[whole]].astype(np.int64) << 32 | row[whole])
        self.grams, self.rows, self.codes, self.n = pairs >> 32, pairs & 0xFFFFFFFF, codes, len(offsets) - 1

    def postings(self, gram: str) -> np.ndarray:
        lo, hi = np.searchsorted(self.grams, [self.codes[gram], self.codes[gram] + 1])
        return self.rows[lo:hi]

    def candidates(self, query: list[frozenset[str]]) -> np.ndarray:
        """Rows that hold all trigrams of one of the sets; all rows for an empty query."""
        if not query:
            return np.arange(self.n)
        found = np.empty(0, np.int64)
        for grams in query:
            rows = None
            for own in sorted((self.postings(g) for g in grams), key=len):
                rows = own if rows is None else np.intersect1d(rows, own, assume_unique=True)
            found = np.union1d(found, rows)
        return found


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + SERVICE_RULES, *,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)`` for every document: all matches by start, then in the order of ``rules``.

    Matches of one rule never overlap; matches of different rules may.
    """
    queries = [required_trigrams(rule.pattern) for rule in rules]
    codes = {g: int.from_bytes(g.encode("ascii"), "big") for query in queries for grams in query for g in grams}
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << 24, bool)
        table[list(codes.values())] = True
        compiled = [rule.compile() for rule in rules]
        for part in slices(batches, "text"):
            block = _Block(part.column("text"), codes, table)
            texts: list[str] = [t or "" for t in part.column("text").to_pylist()]
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                for row in block.candidates(query).tolist():
                    spans[row] += [(m.start(), order, m.end()) for m in compiled[order].finditer(texts[row])
                                   if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
            found = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, span_type)], [key, "spans"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(scan, f"`{key}` {source.schema['key'].dataType.simpleString()}, spans {SPANS}")

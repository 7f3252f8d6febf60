"""Removal of repeated strings against a byte-by-byte search."""

import random

import pytest

from rowgate.llm import repeated_strings

SCHEMA = "doc_id long, text string, kept int, alone string, single int"


def expected(texts, length):
    """Kept bytes and removed spans of each text, in order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone.update(range(i, i + length))
            seen.add(string)
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        out.append((bytes(b for i, b in enumerate(data) if i not in gone), list(zip(starts, ends))))
    return out


@pytest.mark.parametrize("length", [6, 100])
def test_matches_a_search_through_all_strings(spark, length):
    rng = random.Random(length)
    words = ["".join(rng.choices("abcdé\n ", k=rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(60) for _ in range(8)]
    texts = [None, "", "ab", *base, "x" * 400, "x" * 150, base[0], base[1][30:] + text(30), text(20) + base[2][50:300] + base[3]]
    texts += [b[:len(b) // 2] + "!" + b[len(b) // 2:] for b in base] + ["é" * 90, "xé" * 90, text(30_000), text(5) + base[4]]
    texts.append(texts[-2][1000:] + "end")  # both are longer than what is ranked at once
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = sorted(repeated_strings.drop_repeated_strings(docs, length=length, kept="left_over").collect())
    assert [r["doc_id"] for r in found] == list(range(len(texts)))
    got = [(bytes(r["left_over"]), [tuple(span) for span in r["removed"]]) for r in found]
    assert got == expected(texts, length)


def test_rows_with_one_key_keep_each_other_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 40), (1, "abcdefgh" * 40), (None, "0123456789" * 11)], "doc_id long, text string")
    found = repeated_strings.drop_repeated_strings(docs).orderBy("doc_id").collect()
    assert [len(r["kept"]) for r in found] == [10, 8, 8]  # one period of each
    assert repeated_strings.drop_repeated_strings(docs.limit(0)).count() == 0

"""CSV landing against Python's csv module applied line by line, and real CSV files."""

import csv
import os
import re
from collections import Counter

import pandas as pd
import pytest

from rowgate.plans import csv_landing as L
from rowgate.sources.csv_text import (
    classify_lines, read_csv_files, scan_csv_folder, scan_csv_lines, scan_csv_lines_inferred, write_csv_files,
)
from rowgate.workspace import run_namespace, scratch_path

COLS = ("customer_id", "email", "age", "segment")
INT_TEXT = re.compile(r"[+-]?[0-9]+")


def brute_force(data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "customer_csv_lines.parquet"))
    out = []
    for path, g in lines.groupby("file_path"):
        g = g.sort_values("line_no")
        header = g.line.iloc[0].removesuffix("\r").removeprefix("\ufeff")
        names = [n.lower() for n in next(csv.reader([header]))]
        pos = {c: names.index(c) if c in names else None for c in COLS}
        for line_no, line in zip(g.line_no.iloc[1:], g.line.iloc[1:]):
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            raw = [f for f in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', text)]
            fields = [None if r == "" else f for r, f in zip(raw, fields)]
            values = {c: (fields[p] if p is not None and p < len(fields) else None) for c, p in pos.items()}
            if len(fields) != 4:
                status, reason = "bad", "field_count"
            elif values["age"] is not None and not (
                INT_TEXT.fullmatch(values["age"]) and -(2**31) <= int(values["age"]) < 2**31
            ):
                status, reason = "bad", "age_type"
            else:
                status, reason = "good", None
            out.append((path, int(line_no), values, status, reason, text))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_and_classification_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = brute_force(d)
    scan = Counter(tuple(r) for r in L.csv_scan(spark, d).collect())
    assert scan == Counter((p, n, v["customer_id"], v["email"], v["age"], v["segment"]) for p, n, v, _, _, _ in want)
    loaded = Counter(tuple(r) for r in L.csv_bronze_load(spark, d).collect())
    expected = Counter()
    for p, n, v, status, reason, text in want:
        if status == "good":
            age = int(v["age"]) if v["age"] is not None else None
            expected[(p, n, "good", None, v["customer_id"], v["email"], age, v["segment"], None)] += 1
        else:
            expected[(p, n, "bad", reason, None, None, None, None, text)] += 1
    assert loaded == expected
    counts = {r["file_path"]: tuple(r)[1:] for r in L.csv_bad_line_counts(spark, d).collect()}
    per_file = {}
    for p, _, _, status, reason, _ in want:
        t = per_file.setdefault(p, [0, 0, 0])
        t[0] += 1
        t[1] += reason == "field_count"
        t[2] += reason == "age_type"
    assert counts == {p: (n, fc, at, (fc + at) / n) for p, (n, fc, at) in per_file.items() if fc + at}


def test_ingest_job_writes_text_rows(spark, sf001):
    got = L.csv_ingest_job(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, L.csv_scan(spark, sf001).collect()))


def test_header_order_bom_cr_and_quotes(spark):
    # Made-up landed lines: a BOM header in another column order, CRLF endings and quoted values.
    rows = [
        ("f1.csv", 1, "\ufeffSegment,AGE,email,customer_id\r"),
        ("f1.csv", 2, 'retail,41,"a,""b""@x.org",C1\r'),
        ("f1.csv", 3, ""),
        ("f1.csv", 4, "online,,c@x.org,C2"),
        ("f1.csv", 5, "online,30.0,c@x.org,C3"),
        ("f1.csv", 6, "online, 41,c@x.org"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = sorted(map(tuple, scan_csv_lines(lines).collect()))
    assert got == [
        ("f1.csv", 2, "C1", 'a,"b"@x.org', "41", "retail"),
        ("f1.csv", 4, "C2", "c@x.org", None, "online"),
        ("f1.csv", 5, "C3", "c@x.org", "30.0", "online"),
        ("f1.csv", 6, None, "c@x.org", " 41", "online"),
    ]
    status = {r["line_no"]: (r["status"], r["reason"]) for r in classify_lines(lines).collect()}
    assert status == {2: ("good", None), 4: ("good", None), 5: ("bad", "age_type"), 6: ("bad", "field_count")}


def test_further_columns_before_wanted_ones(spark):
    # Made-up landed lines: one file has a column more than the other.
    rows = [
        ("a.csv", 1, "id,customer_id,email,age,segment"), ("a.csv", 2, '7,C1,"a,b@x.org",41,retail'),
        ("b.csv", 1, "customer_id,email,age,segment"), ("b.csv", 2, "C2,c@x.org,30,online"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    assert sorted(map(tuple, scan_csv_lines(lines).collect())) == [
        ("a.csv", 2, "C1", "a,b@x.org", "41", "retail"), ("b.csv", 2, "C2", "c@x.org", "30", "online")]
    status = {r["file_path"]: (r["status"], r["reason"]) for r in classify_lines(lines).collect()}
    assert status == {"a.csv": ("bad", "field_count"), "b.csv": ("good", None)}


def test_odd_quotes_and_line_breaks_within_a_line(spark):
    # Made-up broken and unusual lines.
    rows = [
        ("f.csv", 1, "customer_id,email,age,segment"),
        ("f.csv", 2, 'C2,"open,30,retail'),
        ("f.csv", 3, 'C3,"a\u2028b",30,retail'),
        ("f.csv", 4, 'C4,"a\rb",30,retail'),
        ("f.csv", 5, 'C5,"",30,retail'),
        ("f.csv", 6, 'C6,"' + '""' * 50_000 + '",30,retail'),
        ("f.csv", 7, "C7,a,30,retail,more"),
        ("f.csv", 8, " "),
        ("f.csv", 9, "#9,a, ,retail"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {r.line_no: tuple(r)[2:] for r in scan_csv_lines(lines).collect()}
    assert got[2][0] == "C2" and got[2][2:] == (None, None)
    assert got[3] == ("C3", "a\u2028b", "30", "retail")
    assert got[4] == ("C4", "a\rb", "30", "retail")
    assert got[5] == ("C5", None, "30", "retail")
    assert got[6] == ("C6", '"' * 50_000, "30", "retail")
    assert got[7] == ("C7", "a", "30", "retail")
    assert got[8] == (" ", None, None, None)
    assert got[9] == ("#9", "a", " ", "retail")
    reasons = {r.line_no: r.reason for r in classify_lines(lines).collect()}
    assert reasons == {2: "field_count", 3: None, 4: None, 5: None, 6: None, 7: "field_count", 8: "field_count", 9: "age_type"}


def test_csv_files_round_trip_keeps_spaces(spark):
    df = spark.createDataFrame([(" C1 ", "a@x.org", "41", " retail")], "customer_id string, email string, age string, segment string")
    path = scratch_path(spark, "csv")
    write_csv_files(df, path)
    back = read_csv_files(spark, path, schema="customer_id string, email string, age string, segment string")
    assert [tuple(r) for r in back.collect()] == [(" C1 ", "a@x.org", "41", " retail")]
    inferred = read_csv_files(spark, path, infer=True)
    assert dict(inferred.dtypes)["age"] == "int"


def test_commas_split_only_outside_quotes_wherever_these_stand(spark):
    # Made-up lines with quotes inside fields, doubled quotes and a quote that never closes.
    lines = ["customer_id,email,age,segment", 'C1,a"b,c"d,30,retail', '"C,2","x ""y"", z",,""', 'C3, "e,f" ,"41",a\r', 'C4,"open,5,b', "", "C5"]
    rows = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)], "file_path string, line_no int, line string")
    assert [tuple(r)[2:] for r in scan_csv_lines(rows).orderBy("line_no").collect()] == [
        ("C1", 'a"b,c"d', "30", "retail"), ("C,2", 'x "y", z', None, None), ("C3", ' "e,f" ', "41", "a"),
        ("C4", '"open,5,b', None, None), ("C5", None, None, None)]


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    # Made-up files in folders, one larger than what a task reads at once.
    (tmp_path / "new files").mkdir()
    (tmp_path / "new files" / "a+b%20.csv").write_text("\ufeffSEGMENT,customer_id\r\nretail,C1\r\n\r\n", newline="")
    many = [f"C{i},e{i}@x.de,30,online" for i in range(3000)]
    (tmp_path / "b.csv").write_text("\n".join(["customer_id,email,age,segment", *many, many[0]]))
    (tmp_path / "empty.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = scan_csv_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in found if r["file_path"] != "b.csv"] == [("new files/a+b%20.csv", "C1", None, None, "retail")]
    assert Counter(",".join(tuple(r)[1:]) for r in found if r["file_path"] == "b.csv") == Counter([*many, many[0]])


def test_inferred_types_fit_every_value(spark):
    # Made-up lines: one column of whole numbers, one with a fraction, one with text.
    lines = ["customer_id,email,age,segment", "1,1.5,,a", "20,2,,b", ",3,,7"]
    rows = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)], "file_path string, line_no int, line string")
    found = scan_csv_lines_inferred(rows)
    assert dict(found.dtypes) == {
        "file_path": "string", "line_no": "int", "customer_id": "int", "email": "double", "age": "string", "segment": "string"}
    assert [tuple(r)[2:] for r in found.orderBy("line_no").collect()] == [(1, 1.5, None, "a"), (20, 2.0, None, "b"), (None, 3.0, None, "7")]


def test_loaded_tables_have_few_partitions_and_replace_only_delivered_files(spark):
    # Made-up landed lines: 200 files of one good and one bad line.
    def landed(files, name):
        return spark.createDataFrame(
            [(f, n, line) for f in files for n, line in enumerate(["customer_id,email,age,segment", f"{name},e,30,s", "x"], 1)],
            "file_path string, line_no int, line string")

    ns = run_namespace("csvgroups")
    tables = L.run_csv_bronze_load(spark, landed([f"f{i}.csv" for i in range(200)], "first"), ns)
    L.run_csv_bronze_load(spark, landed(["f7.csv", "new.csv"], "second"), ns)
    L.run_csv_bronze_load(spark, landed(["f8.csv"], "third").where("line_no = 1 OR line = 'x'"), ns)
    for table in tables:
        assert spark.sql(f"SHOW PARTITIONS {table}").count() <= L.FILE_GROUPS
    found = {r["source_file"]: r["customer_id"] for r in spark.read.table(tables[0]).collect()}
    assert found == {f"f{i}.csv": "first" for i in range(200) if i != 8} | {"f7.csv": "second", "new.csv": "second"}
    assert spark.read.table(tables[0]).count() == 200
    assert spark.read.table(tables[1]).count() == 201

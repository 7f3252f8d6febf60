"""CSV sources: landed CSV text held as a table of lines, and CSV files.

A table of ``(file_path, line_no, line)`` rows is parsed entirely with
built-in expressions: every line is split on its own (no record spans two
lines), so the work is spread over all partitions of the lines table.  The
only exchange is attaching each file's header layout to its data lines,
and that layout table (one short row per file) is broadcast after a size
check.

Field rules (RFC 4180 quoting): one trailing ``\\r`` is dropped from every
line and a leading U+FEFF from the header; fields split at commas outside
double quotes; a quoted field loses its quotes and ``""`` inside becomes
``"``; an empty field, quoted or not, is NULL; other text, spaces included, is kept as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.operators.joins import broadcast_if_small
from rowgate.workspace import cut_lineage

CUSTOMER_CSV_COLUMNS: tuple[str, ...] = ("customer_id", "email", "age", "segment")

# Whole-number text in 32-bit range: optional sign and digits, nothing else.
_INT_TEXT = "\\A[+-]?[0-9]+\\z"


def _strip_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\\r\\z", "")


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as an array; empty ones, quoted or not, are NULL.

    Every other piece between quotes lies outside them; only there do commas
    separate fields.  A line holds no line feed, so that can mark the places.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, '"'), "\n"), _unquoted)


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def header_layouts(headers: DataFrame, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """Per ``(file_path, line)`` of a header, the 1-based field position of each wanted column (0 when absent).

    Header names are matched case-insensitively.
    """
    text = F.regexp_replace(_strip_cr(F.col("line")), "\\A\\x{FEFF}", "")
    names = headers.select("file_path", F.transform(split_fields(text), F.lower).alias("names"))
    return names.select(
        "file_path",
        *[F.array_position(F.col("names"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def place_fields(data: DataFrame, headers: DataFrame, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """The non-empty data lines with ``raw_line``, ``fits`` and each column as text.

    ``fits`` tells whether the line has one field per column.  Columns are
    placed by the file's header; missing trailing fields are NULL
    and extra fields are ignored.
    """
    layouts = broadcast_if_small(header_layouts(headers, columns))
    kept = [c for c in data.columns if c != "line"]
    lines = data.withColumn("raw_line", _strip_cr(F.col("line"))).where(F.col("raw_line") != "")
    placed = lines.withColumn("_fields", split_fields(F.col("raw_line"))).join(layouts, "file_path", "left")
    values = [F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}"))).alias(c) for c in columns]
    return placed.select(*kept, "raw_line", (F.size("_fields") == len(columns)).alias("fits"), *values)


def parse_lines(lines: DataFrame, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """One row per non-empty data line with ``file_path, line_no, raw_line, fits`` and each column as text."""
    data = lines.where(F.col("line_no") > 1).select("file_path", "line_no", "line")
    return place_fields(data, lines.where(F.col("line_no") == 1), columns)


def scan_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """Real CSV files below ``folder`` as text columns; each file's columns are placed by its own header.

    ``file_path`` is relative to the folder.  Large files are read in parts: the
    line with the smallest id in a file's first part is its header.
    """
    read = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    root = folder.rstrip("/").rpartition("://")[2].removeprefix("file:") + "/"
    # File paths come as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = read.select(
        F.substring(path, F.instr(path, F.lit(root)) + len(root), F.length(path)).alias("file_path"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"), F.col("_metadata.file_block_start").alias("_start"))
    headers = lines.where("_start = 0").groupBy("file_path").agg(F.min(F.struct("_id", "line")).alias("_first"))
    headers = cut_lineage(headers.select("file_path", "_first.*"))
    data = lines.join(broadcast_if_small(headers.select("_id")), "_id", "left_anti").drop("_id", "_start")
    return place_fields(data, headers, columns).select("file_path", *columns)


def scan_csv_lines(lines: DataFrame, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """CSV text as rows of text columns, plus the source ``file_path`` and ``line_no``."""
    return parse_lines(lines, columns).select("file_path", "line_no", *columns)


def classify_lines(
    lines: DataFrame,
    columns: Sequence[str] = CUSTOMER_CSV_COLUMNS,
    int_columns: Sequence[str] = ("age",),
) -> DataFrame:
    """Sort data lines into good and bad for a typed load.

    A line is bad with reason ``field_count`` when it does not have exactly
    one field per column, else ``age_type`` (generally ``<col>_type``) when an
    integer column holds text that is not a whole number in 32-bit range.
    Good lines get typed values; bad lines keep NULL values and ``raw_line``.
    """
    p = parse_lines(lines, columns)
    reason = F.when(~F.col("fits"), F.lit("field_count"))
    for c in int_columns:
        ok = F.col(c).isNull() | (F.col(c).rlike(_INT_TEXT) & F.col(c).try_cast("int").isNotNull())
        reason = reason.when(~ok, F.lit(f"{c}_type"))
    p = p.withColumn("reason", reason)
    good = F.col("reason").isNull()
    typed = []
    for c in columns:
        v = F.col(c).try_cast("int") if c in int_columns else F.col(c)
        typed.append(F.when(good, v).alias(c))
    return p.select(
        "file_path",
        "line_no",
        F.when(good, "good").otherwise("bad").alias("status"),
        "reason",
        *typed,
        F.when(~good, F.col("raw_line")).alias("raw_line"),
    )


def bad_line_counts(classified: DataFrame) -> DataFrame:
    """Per file with at least one bad line: data lines, bad lines per reason and bad share."""
    per_file = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason") == "field_count").alias("field_count"),
        F.count_if(F.col("reason") == "age_type").alias("age_type"),
    )
    return per_file.where((F.col("field_count") + F.col("age_type")) > 0).select(
        "file_path",
        F.col("data_lines").cast("bigint"),
        F.col("field_count").cast("bigint"),
        F.col("age_type").cast("bigint"),
        ((F.col("field_count") + F.col("age_type")) / F.col("data_lines")).cast("double").alias("bad_share"),
    )


_INFER_ORDER: tuple[tuple[str, T.DataType], ...] = (
    ("int", T.IntegerType()),
    ("bigint", T.LongType()),
    ("double", T.DoubleType()),
    ("boolean", T.BooleanType()),
)


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, T.DataType]:
    """Pick, per text column, the narrowest type that every non-NULL value casts to.

    One aggregation over all values counts, per column and candidate type,
    the values that fail to cast; the first type with no failure wins and
    text is the fallback.
    """
    aggs = []
    for c in columns:
        for name, _ in _INFER_ORDER:
            aggs.append(
                F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(name).isNull()).alias(f"{c}__{name}")
            )
        aggs.append(F.count_if(F.col(c).isNotNull()).alias(f"{c}__present"))
    counts = df.agg(*aggs).first()
    out: dict[str, T.DataType] = {}
    for c in columns:
        chosen: T.DataType = T.StringType()
        if counts[f"{c}__present"] > 0:
            for name, dtype in _INFER_ORDER:
                if counts[f"{c}__{name}"] == 0:
                    chosen = dtype
                    break
        out[c] = chosen
    return out


def scan_csv_lines_inferred(lines: DataFrame, columns: Sequence[str] = CUSTOMER_CSV_COLUMNS) -> DataFrame:
    """CSV text with each column cast to the type inferred from all its values."""
    text = scan_csv_lines(lines, columns)
    types = infer_types(text, columns)
    return text.select(
        "file_path", "line_no", *[F.col(c).try_cast(types[c]).alias(c) for c in columns]
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    A declared ``schema`` is the default; ``infer=True`` asks Spark to infer
    types, which costs an extra pass over the files.  Quotes escape quotes as
    in RFC 4180 and surrounding spaces are kept.
    """
    r = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def write_csv_files(df: DataFrame, path: str) -> None:
    """Write CSV files with a header into a new folder, keeping surrounding spaces of values.

    An existing folder at ``path`` is an error rather than being replaced.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

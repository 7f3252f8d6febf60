"""Text helpers shared by the validation rules.

Spark's ``trim`` removes only U+0020 and its regex ``\\s`` knows six ASCII
characters, so neither matches the notion of "blank" used by the rules.  The
blank set is therefore spelled out once here and reused for trimming, blank
tests and regular-expression classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters: the 29 code points Python's str.isspace() accepts.
BLANK_RANGES: tuple[tuple[int, int], ...] = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2028),
    (0x2029, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)

BLANK_CODEPOINTS: tuple[int, ...] = tuple(
    cp for lo, hi in BLANK_RANGES for cp in range(lo, hi + 1)
)

BLANKS: str = "".join(chr(cp) for cp in BLANK_CODEPOINTS)


def _class_item(lo: int, hi: int) -> str:
    def esc(cp: int) -> str:
        return f"\\x{cp:02X}" if cp <= 0xFF else f"\\x{{{cp:04X}}}"

    return esc(lo) if lo == hi else f"{esc(lo)}-{esc(hi)}"


# Body of a regex character class listing the blank characters, written with
# escapes that Java regex (Spark) and RE2 (DuckDB) both understand.
BLANK_CLASS: str = "".join(_class_item(lo, hi) for lo, hi in BLANK_RANGES)

# Email shape after trimming: local@domain.tld with neither part holding '@'
# or a blank, and a top-level label of two or more ASCII letters.  The first
# alternative adds no address to the second: it is what nearly all of them
# are, printable ASCII, which Java tells several times as fast.
EMAIL_PATTERN: str = (
    f"\\A(?:[!-?A-~]+@[!-?A-~]+|[^@{BLANK_CLASS}]+@[^@{BLANK_CLASS}]+)\\.[A-Za-z]{{2,}}\\z"
)


def blank_trim(col: Column) -> Column:
    """Remove blank characters from both ends of a string column."""
    return F.btrim(col, F.lit(BLANKS))


def is_blank(col: Column) -> Column:
    """True when a non-NULL string holds only blank characters (or nothing)."""
    return blank_trim(col) == F.lit("")


def unicode_upper(col: Column) -> Column:
    """Full Unicode upper-casing ('ß' becomes 'SS', dotless '\u0131' becomes 'I')."""
    return F.upper(col)


def duckdb_blank_chars_sql() -> str:
    """A DuckDB expression that evaluates to the blank characters as one string."""
    return "(" + " || ".join(f"chr({cp})" for cp in BLANK_CODEPOINTS) + ")"

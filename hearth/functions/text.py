"""Text cleaning expressions.

Stripping follows Python's notion of white space (str.strip / str.isspace), which
covers tabs, newlines, no-break spaces and the other Unicode space separators.
Spark's own trim() removes only ASCII spaces, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as one regular-expression class
# that both Java and RE2 regular expressions understand.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain string, for character-set trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_RUNS = rf"{WHITE_SPACE}+"
ASCII_DIGITS = r"^[0-9]+$"

MISSING_TEXT = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def _missing(c: Column, null_text: bool) -> Column:
    return c if null_text else F.coalesce(c, F.lit(MISSING_TEXT))


def normalize_county(c: Column | str, null_text: bool = False) -> Column:
    """Join form of a county name: stripped, lower-cased, inner white space collapsed.

    Suffixes, punctuation and accents stay as they are; missing text becomes 'nan'
    unless ``null_text`` keeps it NULL.
    """
    return _missing(collapse_ws(F.lower(strip_ws(c))), null_text)


def normalize_state(c: Column | str, null_text: bool = False) -> Column:
    """Join form of a state abbreviation: stripped and lower-cased."""
    return _missing(F.lower(strip_ws(c)), null_text)


def clean_text(c: Column | str, null_text: bool = False) -> Column:
    """Stripped text with its case kept; missing text becomes 'nan'."""
    return _missing(strip_ws(c), null_text)


def zfill(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is kept whole."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def clean_zip(c: Column | str, pad_zip: bool = False, null_text: bool = False) -> Column:
    """ZIP text as the warehouse stores it.

    By default an all-digit ZIP loses its leading zeros ('01001' -> '1001', '000' -> '0'),
    the way a numeric read of the column renders it.  ``pad_zip`` pads to five digits
    instead and keeps longer ZIPs as they are.
    """
    s = strip_ws(c)
    digits = s.rlike(ASCII_DIGITS)
    if pad_zip:
        fixed = zfill(s, 5)
    else:
        fixed = F.regexp_replace(s, r"^0+(?=.)", "")
    return _missing(F.when(digits, fixed).otherwise(s), null_text)

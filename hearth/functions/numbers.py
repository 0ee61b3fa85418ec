"""Number parsing, IEEE division and county-code (FIPS) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.text import strip_ws, zfill

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

UNMATCHED_FIPS = "00000"
_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_NUMBER_CHARS = "0123456789.eE+-"


def _plain_value(s: Column) -> Column:
    """The double of already stripped text if it is a plain decimal number, else NULL.

    Text made only of digits, '.', 'e', 'E', '+' and '-' that Spark's number cast
    accepts is exactly text matching PLAIN_NUMBER; checking the character set first
    rules out the cast's extra forms ('NaN', 'Infinity', '12d', '0x1p3').  This is
    much cheaper than a regular expression on every value.
    """
    only_number_chars = (F.length(s) > 0) & (F.length(F.translate(s, _NUMBER_CHARS, "")) == 0)
    return F.when(only_number_chars, s.try_cast("double"))


def is_plain_number(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number (NULL for NULL text)."""
    s = strip_ws(c)
    return F.when(s.isNotNull(), _plain_value(s).isNotNull())


def parse_number(c: Column | str, positive_only: bool = False) -> Column:
    """Parse number text into a double; anything but a plain decimal number is NULL.

    'NaN', 'N/A', '1,200', '$5', '12d' and empty text all become NULL; '-666666666'
    and '0' stay numbers unless ``positive_only`` asks for values above zero.
    """
    value = _plain_value(strip_ws(c))
    if positive_only:
        value = F.when(value > 0, value)
    return value


def nan_to_null(c: Column) -> Column:
    """``c``, which is evaluated once, with NULL for NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def ieee_div(a: Column | str, b: Column | str) -> Column:
    """a / b with IEEE 754 results, but NULL where IEEE gives NaN.

    A non-zero number over zero is infinity with the sign of the quotient; 0 / 0,
    infinity / infinity and anything with NULL are NULL.
    """
    a, b = _col(a), _col(b)
    neg_zero = b.cast("string").startswith("-")
    over_zero = a * F.when(neg_zero, F.lit(-_INF)).otherwise(F.lit(_INF))
    return nan_to_null(F.when(b == 0, over_zero).otherwise(a / b))


def repair_fips(c: Column | str) -> Column:
    """Five-digit county code from a rent-area code.

    The text is read as a number, divided by 100000 and floored, so '0100199999' and
    '4815799999.0' give '01001' and '48157'.  Results are zero-padded to at least five
    characters and longer ones kept whole ('12345699999' gives '123456').  NULL,
    unparseable or infinite text gives '00000', which still counts as a code.
    """
    x = parse_number(c)
    q = x / F.lit(100000.0)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))
    small = F.abs(q) < F.lit(9.0e18)
    whole = F.when(small, F.floor(q).cast("string")).otherwise(
        F.floor(q.try_cast("decimal(38,0)")).cast("string")
    )
    return F.when(finite & whole.isNotNull(), zfill(whole, 5)).otherwise(F.lit(UNMATCHED_FIPS))


def compose_fips(state: Column | str, county: Column | str) -> Column:
    """State code padded to two characters followed by county code padded to three.

    Longer parts are kept whole; NULL if either part is NULL.
    """
    return F.concat(zfill(state, 2), zfill(county, 3))


def split_county_state(name: Column | str) -> tuple[Column, Column]:
    """Split 'County, State' at the first comma into lower-case stripped parts.

    The state part keeps any later commas and is NULL when there is no comma.
    """
    parts = F.split(_col(name), ",", 2)
    county = F.lower(strip_ws(F.get(parts, 0)))
    state = F.lower(strip_ws(F.get(parts, 1)))
    return county, state

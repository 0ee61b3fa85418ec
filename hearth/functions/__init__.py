"""Column -> Column building blocks.  All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from hearth.functions.numbers import (
    compose_fips,
    ieee_div,
    parse_number,
    repair_fips,
    split_county_state,
)
from hearth.functions.text import (
    clean_text,
    clean_zip,
    collapse_ws,
    normalize_county,
    normalize_state,
    strip_ws,
    zfill,
)

__all__ = [
    "clean_text",
    "clean_zip",
    "collapse_ws",
    "compose_fips",
    "ieee_div",
    "normalize_county",
    "normalize_state",
    "parse_number",
    "repair_fips",
    "split_county_state",
    "strip_ws",
    "zfill",
]

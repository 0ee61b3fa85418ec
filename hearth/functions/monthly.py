"""Arrays with an entry per month, parsed and scored for a whole batch of rows at a time.

Spark evaluates functions on array elements one by one and without compiled code, which for
hundreds of months a row costs more than all other steps together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.numbers import PLAIN_NUMBER
from hearth.functions.text import WHITE_SPACE_CHARS
from hearth.options import ScoringOptions

#: Numbers that Arrow reads like Spark does; it refuses some others, such as '+5' and '1e999'.
USUAL_NUMBER = r"^-?[0-9]{1,15}([.][0-9]{1,15})?$"
#: Rows whose months are scored at a time, so that they stay in the processor's cache.
ROWS = 256


def _starts(lists: pa.Array) -> np.ndarray:
    """Where each list begins in the flattened array, and where the last one ends."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _doubles(values: pa.Array) -> np.ndarray:
    """The numbers with NaN for NULL."""
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def parse_numbers(texts: Column, positive_only: bool = False) -> Column:
    """:func:`~hearth.functions.numbers.parse_number` of every entry of an array of texts."""

    def parsed(lists: pa.Array) -> pa.Array:
        stripped = pc.utf8_trim(lists.flatten(), WHITE_SPACE_CHARS)
        usual = pc.match_substring_regex(stripped, USUAL_NUMBER)
        numbers = np.array(_doubles(pc.if_else(usual, stripped, None)))
        others = np.flatnonzero(pc.fill_null(pc.invert(usual), False).to_numpy(zero_copy_only=False))
        for i, text in zip(others, stripped.take(pa.array(others)).to_pylist()):
            numbers[i] = float(text) if re.match(PLAIN_NUMBER, text) else np.nan
        if positive_only:
            numbers[~(numbers > 0)] = np.nan
        return pa.ListArray.from_arrays(_starts(lists), pa.array(numbers, from_pandas=True))

    return F.arrow_udf(parsed, "array<double>")(texts)


def _mean_index(value: np.ndarray, rent: np.ndarray, income: np.ndarray, options: ScoringOptions) -> np.ndarray:
    """The mean index over the last axis, the rent areas, summed in ascending order; NaN stands for NULL."""
    index = 100.0 / (options.price_weight * (value / income) + options.rent_weight * (rent * 12.0 / income))
    index.sort(axis=-1)
    total, n = np.zeros(index.shape[:-1]), np.zeros(index.shape[:-1])
    for area in np.moveaxis(index, -1, 0):
        known = ~np.isnan(area)
        total[known] += area[known]
        n += known
    return total / n


def monthly_indexes(
    values: Column, files: Column, held: Column, options: ScoringOptions, value_at: Sequence[int] | None = None, rent_at: Sequence[int] | None = None
) -> Column:
    """A ZIP's index at every month, as an array.

    ``values`` has its home value at each month, ``files`` the county's rent files, each an array of areas
    with their ``rent`` and ``income``, and ``held`` the place of the file in force at each month, or one
    place for all months; a place below 0 gives NULL.  ``value_at`` and ``rent_at`` pick the months whose
    home values and rents are paired; by default each month is paired with itself.
    Equal to scoring a row per month and area and taking the mean over the areas.
    """

    def scored(values: pa.Array, files: pa.Array, held: pa.Array) -> pa.Array:
        rows = len(values)
        if not rows:
            return pa.array([], pa.list_(pa.float64()))
        months = _doubles(values.flatten()).reshape(rows, -1)
        places = held.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
        months = months if value_at is None else months[:, value_at]
        places = places if rent_at is None else places[:, rent_at]
        areas = files.flatten()
        first = _starts(areas)
        sizes = np.diff(first)
        file = np.repeat(np.arange(len(areas)), sizes)
        at = np.arange(len(file)) - first[file]
        # A row per file, and one more that stands for no file.
        rent, income = np.full((2, len(areas) + 1, max(sizes.max(initial=0), 1)), np.nan)
        flat = areas.flatten()
        rent[file, at], income[file, at] = _doubles(pc.struct_field(flat, "rent")), _doubles(pc.struct_field(flat, "income"))
        places = np.where(places < 0, len(areas), places + _starts(files)[:-1, None])
        found = np.empty(months.shape)
        with np.errstate(all="ignore"):
            for i in range(0, rows, ROWS):
                some = places[i : i + ROWS]
                width = max(np.append(sizes, 0)[some].max(initial=0), 1)
                found[i : i + ROWS] = _mean_index(months[i : i + ROWS, :, None], rent[some, :width], income[some, :width], options)
        starts = np.arange(rows + 1, dtype=np.int32) * months.shape[1]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.ravel(), from_pandas=True))

    return F.arrow_udf(scored, "array<double>")(values, files, held)

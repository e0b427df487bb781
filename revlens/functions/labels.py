"""Small display and normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (spaces, tabs, newlines,
# no-break spaces and the like).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(col: Column) -> Column:
    """Remove all leading and trailing white space; null stays null."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def star_number(rating: Column) -> Column:
    """Integer part of a rating; null when absent or not representable."""
    return rating.try_cast("int")


def star_label(rating: Column) -> Column:
    """``4 Star`` for a rating of 4.0; null for a null rating."""
    return F.concat(star_number(rating).cast("string"), F.lit(" Star"))


def purchase_label(verified: Column, long_form: bool = True) -> Column:
    """``Verified Purchase`` / ``Unverified Purchase`` or the short words."""
    suffix = " Purchase" if long_form else ""
    return F.when(verified, "Verified" + suffix).when(~verified, "Unverified" + suffix)


def text_length(text: Column) -> Column:
    """Length in Unicode code points; nothing is trimmed."""
    return F.char_length(text)


def bytes_to_gib(num_bytes: Column, places: int) -> Column:
    """Bytes in gibibytes, rounded half to even."""
    return F.bround(num_bytes / F.lit(1024.0 ** 3), places)

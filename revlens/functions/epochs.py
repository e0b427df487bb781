"""Epoch numbers to UTC timestamps and calendar period labels.

Review times arrive as Unix epoch numbers whose unit is not stored.  The
unit is decided for a whole column (or a whole user): milliseconds when the
largest value exceeds 10^12, else seconds.  A second-valued row in a
millisecond column therefore lands in January 1970, as intended.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_THRESHOLD = 10**12

# Largest magnitudes that still fit Spark's microsecond timestamps.
MAX_MILLIS = 9_223_372_036_854_775
_MAX_SECONDS = 9_223_372_036_854

GRAIN_FORMATS = {"year": "yyyy", "month": "yyyy-MM"}


def epoch_to_timestamp(epoch: Column, largest: Column) -> Column:
    """UTC timestamp of ``epoch``, read in ms when ``largest`` exceeds 10^12."""
    as_millis = largest > MILLIS_THRESHOLD
    return (F.when(epoch.isNull(), F.lit(None).cast("timestamp"))
            .when(as_millis & (F.abs(epoch) <= MAX_MILLIS), F.timestamp_millis(epoch))
            .when(~as_millis & (F.abs(epoch) <= _MAX_SECONDS), F.timestamp_seconds(epoch)))


def period_label(ts: Column, grain: str) -> Column:
    """``2019``, ``2019Q3`` or ``2019-07`` for a timestamp; null stays null."""
    if grain == "quarter":
        return F.concat(F.date_format(ts, "yyyy"), F.lit("Q"), F.quarter(ts).cast("string"))
    if grain not in GRAIN_FORMATS:
        raise ValueError(f"grain must be year, quarter or month, not {grain!r}")
    return F.date_format(ts, GRAIN_FORMATS[grain])

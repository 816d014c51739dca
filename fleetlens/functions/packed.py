"""Packed integer dates (``yyyymmdd``), times and durations (``hhmmss``) as collectors store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hours_of(col: Column | str) -> Column:
    return F.floor(_c(col) / 10000).cast("bigint")


def minutes_of(col: Column | str) -> Column:
    return F.pmod(F.floor(_c(col) / 100).cast("bigint"), F.lit(100))


def seconds_of(col: Column | str) -> Column:
    return F.pmod(_c(col).cast("bigint"), F.lit(100))


def packed_date_text(col: Column | str) -> Column:
    """``yyyymmdd`` to ``yyyy-mm-dd``; 0 (never) and null give null."""
    c = _c(col)
    text = F.format_string("%04d-%02d-%02d", F.floor(c / 10000).cast("int"),
                           F.pmod(F.floor(c / 100).cast("int"), F.lit(100)),
                           F.pmod(c, F.lit(100)))
    return F.when(c.isNull() | (c == 0), F.lit(None).cast("string")).otherwise(text)


def packed_time_text(col: Column | str) -> Column:
    """``hhmmss`` to zero-padded ``hh:mm:ss``."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%02d:%02d:%02d", hours_of(c), minutes_of(c), seconds_of(c)))


def packed_duration_seconds(col: Column | str) -> Column:
    """Exact seconds of an ``hhmmss`` duration, for any number of hours."""
    c = _c(col)
    return (hours_of(c) * 3600 + minutes_of(c) * 60 + seconds_of(c)).cast("bigint")


def packed_duration_text(col: Column | str) -> Column:
    """``hh:mm:ss`` of a duration below 100 hours; ``00:00:00`` from 100 hours on."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c < 1000000, packed_time_text(c)).otherwise(F.lit("00:00:00"))


def packed_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Timestamp (no zone) from a packed date and time; invalid or zero dates give null."""
    d, t = _c(date_col), _c(time_col)
    secs = seconds_of(F.coalesce(t, F.lit(0)))
    return F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), F.pmod(F.floor(d / 100).cast("int"), F.lit(100)),
        F.pmod(d, F.lit(100)), hours_of(F.coalesce(t, F.lit(0))).cast("int"),
        minutes_of(F.coalesce(t, F.lit(0))).cast("int"), secs.cast("decimal(16,6)"))

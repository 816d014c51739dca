"""Snapshot helpers: latest capture, as-of lookups, retention and last-known-state merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import bounded_broadcast


def _ts_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def latest_rows(df: DataFrame, keys: Sequence[str], ts: str, as_of=None,
                broadcast_latest: bool = True) -> DataFrame:
    """All rows at each key's greatest ``ts`` (not after ``as_of`` when given); ties kept.

    The per-key maxima are one row per key. With ``broadcast_latest`` (keys such as the
    server, whose count is bounded by the size of the fleet, not by the data) that small
    side is broadcast after its size is checked, so a server holding a third of the rows
    causes no skewed shuffle; an oversized side is joined by shuffle instead.
    """
    keys = list(keys)
    src = df if as_of is None else df.where(F.col(ts) <= _ts_lit(as_of))
    latest = src.groupBy(*keys).agg(F.max(ts).alias(ts))
    if broadcast_latest:
        latest = bounded_broadcast(latest)
    return src.join(latest, keys + [ts], "left_semi")


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
               right_ts: str, values: Sequence[str], prefix: str = "") -> DataFrame:
    """Attach to each left row the ``values`` of the right row with the same ``keys`` and the
    greatest ``right_ts`` not after ``left_ts`` (nulls when there is none).

    The right rows become validity intervals [ts, next ts). Each interval is listed once per
    day it covers (open intervals up to the last day of the left side), and the join is an
    equi-join on (keys, day) plus the interval test. A left row meets at most the intervals
    of its own day, so the join stays linear and a hot key is spread over its days.
    Right rows repeated with the same (keys, ts) count once.
    """
    keys = list(keys)
    r = right.select(*keys, F.col(right_ts).alias("_from"), *values).dropDuplicates(keys + ["_from"])
    w = Window.partitionBy(*keys).orderBy("_from")
    last_day = left.select(F.max(F.to_date(left_ts))).scalar()
    r = r.withColumn("_to", F.lead("_from").over(w))
    r = r.withColumn("_day", F.explode(F.sequence(
        F.to_date("_from"),
        F.greatest(F.to_date("_from"), F.coalesce(F.to_date("_to"), last_day)))))
    renamed = [F.col(v).alias(prefix + v) for v in values]
    r = r.select(*keys, "_day", "_from", "_to", *renamed)
    lj = left.withColumn("_day", F.to_date(left_ts))
    cond = [lj[k].eqNullSafe(r[k]) for k in keys] + [
        lj["_day"] == r["_day"], r["_from"] <= lj[left_ts],
        r["_to"].isNull() | (lj[left_ts] < r["_to"])]
    out = lj.join(r, cond, "left")
    return out.select(lj["*"], *[r[prefix + v] for v in values]).drop("_day")

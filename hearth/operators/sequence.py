"""Keyed running counters over ordered event logs, split so a hot key scales.

Device monitors count samples: "consecutive polls above half load", "errors
since the last good read", "unusual statuses so far". Each is a counter that
adds on some rows and resets on others, walked per key in time order. Written
as one window per key, a device holding a third of the data would be sorted in
a single task. Instead the log is cut into time buckets per key:

1. one window per (key, bucket) computes local running counts;
2. one small row per (key, bucket) carries the bucket's totals, and a window
   over those rows gives each bucket the counts of every earlier bucket;
3. a join on (key, bucket) adds the carried counts back to the local ones.

The big side is shuffled once, on (key, bucket); the summary is tiny (keys x
buckets) and adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def join_keeping_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, so that rows with a null key are not lost."""
    named = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(named, match, how).drop(*[f"_right_{k}" for k in keys])


@dataclass(frozen=True)
class Counter:
    """A counter named ``name`` that adds 1 where ``add`` and restarts where ``reset``.

    The result column ``name`` holds, per row, the number of ``add`` rows after
    the last ``reset`` row strictly before it, up to and including the row.
    On an ``add`` row that is the counter's value after adding; on a ``reset``
    row it is the count of the run the row closes. Rows that are neither leave
    the counter alone.
    """

    name: str
    add: Column
    reset: Column | None = None


def running_counters(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    counters: list[Counter],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add one column per counter, walked per ``keys`` in ``order``.

    ``order`` must start with ``time_col`` so the time buckets follow the
    walk order; the remaining columns break ties.
    """
    bucket = "_bucket"
    staged = df.withColumn(bucket, F.floor(F.unix_micros(F.col(time_col)) / (bucket_seconds * 1_000_000)))
    for c in counters:
        staged = staged.withColumn(f"_add_{c.name}", F.coalesce(c.add, F.lit(False)).cast("long"))
        reset = c.reset if c.reset is not None else F.lit(False)
        staged = staged.withColumn(f"_rst_{c.name}", F.coalesce(reset, F.lit(False)))

    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    for c in counters:
        a, r = f"_add_{c.name}", f"_rst_{c.name}"
        staged = staged.withColumn(f"_la_{c.name}", F.sum(a).over(upto))
        # local running count at the last reset strictly before this row
        staged = staged.withColumn(
            f"_lr_{c.name}", F.max(F.when(F.col(r), F.col(f"_la_{c.name}"))).over(before)
        )

    summary_aggs = []
    for c in counters:
        summary_aggs.append(F.sum(f"_add_{c.name}").alias(f"_tot_{c.name}"))
        summary_aggs.append(
            F.max(F.when(F.col(f"_rst_{c.name}"), F.col(f"_la_{c.name}"))).alias(f"_lastrst_{c.name}")
        )
    summary = staged.groupBy(*keys, bucket).agg(*summary_aggs)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    for c in counters:
        off = f"_off_{c.name}"
        summary = summary.withColumn(off, F.coalesce(F.sum(f"_tot_{c.name}").over(earlier), F.lit(0)))
        summary = summary.withColumn(
            f"_carry_{c.name}", F.max(F.col(off) + F.col(f"_lastrst_{c.name}")).over(earlier)
        )
    summary = summary.select(
        *keys, bucket, *[x for c in counters for x in (f"_off_{c.name}", f"_carry_{c.name}")]
    )

    out = join_keeping_nulls(staged, summary, [*keys, bucket])
    for c in counters:
        total = F.col(f"_off_{c.name}") + F.col(f"_la_{c.name}")
        last_reset = F.coalesce(
            F.col(f"_off_{c.name}") + F.col(f"_lr_{c.name}"), F.col(f"_carry_{c.name}"), F.lit(0)
        )
        out = out.withColumn(c.name, total - last_reset)
    return out.select(*df.columns, *[c.name for c in counters])


def next_time(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    out: str = "next_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the next row's ``time_col`` per ``keys`` in time order (null for the last row).

    Same split as ``running_counters``: a bucket-local ``lead`` covers all but
    each bucket's last row, and a small per-bucket summary gives that row the
    first time of the key's next non-empty bucket. No key is sorted whole in
    one task.
    """
    bucket = "_nt_bucket"
    staged = df.withColumn(bucket, F.floor(F.unix_micros(F.col(time_col)) / (bucket_seconds * 1_000_000)))
    local = Window.partitionBy(*keys, bucket).orderBy(time_col)
    staged = staged.withColumn("_nt_local", F.lead(time_col).over(local))
    summary = staged.groupBy(*keys, bucket).agg(F.min(time_col).alias("_nt_first"))
    following = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("_nt_next_bucket", F.lead("_nt_first").over(following)).drop("_nt_first")
    joined = join_keeping_nulls(staged, summary, [*keys, bucket])
    return joined.withColumn(out, F.coalesce(F.col("_nt_local"), F.col("_nt_next_bucket"))).drop(
        bucket, "_nt_local", "_nt_next_bucket"
    )


@dataclass(frozen=True)
class Cumulative:
    """A per-key cumulative value: ``agg`` of ``value`` over the rows before (``preceding``)
    or after (``following``) each row in walk order, optionally including the row.

    ``agg`` is ``min``, ``max`` or ``nearest`` (the closest non-null value: the latest one
    looking back, the earliest one looking ahead).
    """

    name: str
    value: Column
    agg: str = "nearest"
    direction: str = "preceding"
    include_current: bool = False


def cumulative(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    specs: list[Cumulative],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add one column per spec, computed per ``keys`` in ``order`` (which starts with ``time_col``).

    Split as in ``running_counters``: windows run per (key, time bucket), a
    per-bucket summary carries values across buckets, and one join brings the
    carried values back. A hot key spreads over its buckets.
    """
    bucket = "_cu_bucket"
    staged = df.withColumn(bucket, F.floor(F.unix_micros(F.col(time_col)) / (bucket_seconds * 1_000_000)))
    order_struct = F.struct(*[F.col(c) for c in order])
    local = Window.partitionBy(*keys, bucket).orderBy(*order)
    summary_aggs = []
    for s in specs:
        v = f"_cu_v_{s.name}"
        staged = staged.withColumn(v, s.value)
        if s.direction == "preceding":
            frame = local.rowsBetween(Window.unboundedPreceding, 0 if s.include_current else -1)
        else:
            frame = local.rowsBetween(0 if s.include_current else 1, Window.unboundedFollowing)
        if s.agg == "min":
            loc, summ = F.min(v).over(frame), F.min(v)
        elif s.agg == "max":
            loc, summ = F.max(v).over(frame), F.max(v)
        elif s.direction == "preceding":
            loc = F.last(v, ignorenulls=True).over(frame)
            summ = F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_struct))
        else:
            loc = F.first(v, ignorenulls=True).over(frame)
            summ = F.min_by(F.col(v), F.when(F.col(v).isNotNull(), order_struct))
        staged = staged.withColumn(f"_cu_l_{s.name}", loc)
        summary_aggs.append(summ.alias(f"_cu_s_{s.name}"))
    summary = staged.groupBy(*keys, bucket).agg(*summary_aggs)
    across = Window.partitionBy(*keys).orderBy(bucket)
    carried = []
    for s in specs:
        src = f"_cu_s_{s.name}"
        frame = (
            across.rowsBetween(Window.unboundedPreceding, -1)
            if s.direction == "preceding"
            else across.rowsBetween(1, Window.unboundedFollowing)
        )
        if s.agg == "min":
            c = F.min(src).over(frame)
        elif s.agg == "max":
            c = F.max(src).over(frame)
        elif s.direction == "preceding":
            c = F.last(src, ignorenulls=True).over(frame)
        else:
            c = F.first(src, ignorenulls=True).over(frame)
        carried.append(c.alias(f"_cu_c_{s.name}"))
    summary = summary.select(*keys, bucket, *carried)
    out = join_keeping_nulls(staged, summary, [*keys, bucket])
    for s in specs:
        loc, car = F.col(f"_cu_l_{s.name}"), F.col(f"_cu_c_{s.name}")
        if s.agg == "min":
            val = F.least(loc, car)
        elif s.agg == "max":
            val = F.greatest(loc, car)
        else:
            val = F.coalesce(loc, car)
        out = out.withColumn(s.name, val)
    return out.select(*df.columns, *[s.name for s in specs])

"""The bucketed window primitives against plain per-key loops on random data."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators.sequence import Counter, Cumulative, cumulative, next_time, running_counters

T0 = datetime.datetime(2026, 1, 1)


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["hot", "hot", "hot", "a", "b"])  # one key holds most rows
        t = T0 + datetime.timedelta(seconds=rng.randint(0, 5 * 86400))
        v = rng.choice([None, rng.randint(0, 50)])
        rows.append((key, t, i, v, rng.random() < 0.2))
    return rows


def _expected(rows, spec):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        for i, r in enumerate(rs):
            if spec.direction == "preceding":
                window = rs[: i + 1] if spec.include_current else rs[:i]
            else:
                window = rs[i:] if spec.include_current else rs[i + 1:]
            vals = [x[3] for x in window if x[3] is not None]
            if spec.agg == "min":
                out[r[2]] = min(vals) if vals else None
            elif spec.agg == "max":
                out[r[2]] = max(vals) if vals else None
            elif spec.direction == "preceding":
                out[r[2]] = vals[-1] if vals else None
            else:
                out[r[2]] = vals[0] if vals else None
    return out


@pytest.mark.parametrize("bucket", [600, 3600, 86400, 86400 * 30])
def test_cumulative_matches_loop(spark, bucket):
    rows = _rows(bucket)
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v long, flag boolean")
    specs = [Cumulative(f"{agg}_{d}_{int(inc)}", F.col("v"), agg, d, inc)
             for agg in ("min", "max", "nearest") for d in ("preceding", "following") for inc in (False, True)]
    got = cumulative(df, ["k"], ["t", "id"], "t", specs, bucket).collect()
    for spec in specs:
        want = _expected(rows, spec)
        assert {r.id: r[spec.name] for r in got} == want, spec.name


@pytest.mark.parametrize("bucket", [600, 86400])
def test_counters_and_next_time_match_loop(spark, bucket):
    rows = _rows(bucket + 1)
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v long, flag boolean")
    counted = running_counters(df, ["k"], ["t", "id"], "t",
                               [Counter("c", add=F.col("v").isNotNull(), reset=F.col("flag"))], bucket).collect()
    nxt = next_time(df, ["k"], "t", "nt", bucket).collect()
    want_c, want_n = {}, {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        c = 0
        for i, r in enumerate(rs):
            if r[3] is not None:
                c += 1
            want_c[r[2]] = c
            if r[4]:
                c = 0
            want_n[r[2]] = rs[i + 1][1] if i + 1 < len(rs) else None
    assert {r.id: r.c for r in counted} == want_c
    assert {r.id: r.nt for r in nxt} == want_n

"""Tables that several runs fill."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F

from hearth.plans import feeds
from hearth.session import shared_dir
from hearth.sinks.growing import append_new, sizes
from hearth.streaming import io


def _path(spark) -> str:
    return f"{shared_dir(spark)}/growing/{uuid.uuid4().hex}"


def test_only_new_rows_are_added(spark):
    path = _path(spark)
    rows = spark.range(100).selectExpr("if(id = 7, null, id) as id", "date_add(date'2026-01-01', int(id % 3)) as day", "id * 2 as at")
    assert sizes(spark, {"t": path}) == {"t": 0}
    for part in (rows.filter("at < 90"), rows, rows, rows.limit(0)):
        append_new(part.union(part), path, ["id"], "day", "at")
    assert sorted(map(str, spark.read.parquet(path).select("id", "day", "at").collect())) == sorted(map(str, rows.collect()))


def test_a_run_reads_only_the_days_it_adds_to(spark):
    path = _path(spark)
    day = lambda d: spark.range(4).select("id", F.lit(datetime.date(2026, 1, d)).alias("day"))
    for d in (1, 2):
        append_new(day(d), path, ["id"], "day")
    for name in os.listdir(f"{path}/day=2026-01-01"):  # a day that can't be read any more
        with open(f"{path}/day=2026-01-01/{name}", "wb") as file:
            file.write(b"lost")
    append_new(day(2), path, ["id"], "day")
    assert spark.read.schema("id long, day date").parquet(path).filter("day = '2026-01-02'").count() == 4


def test_monthly_backfill(spark, odd):
    report = feeds.feed_backfill_monthly(spark, odd).orderBy("month", "table_name").collect()
    assert {r["month"].month for r in report} == {1, 2, 3} and len(report) == 3 * len(feeds.FEED_TABLES)
    for name in feeds.FEED_TABLES:
        own, total = [r for r in report if r["table_name"] == name], 0
        for r in own:
            total += r["added"]
            assert r["stored"] == total
        whole = getattr(feeds, name)(spark, odd)
        assert total == (whole.filter("error is null") if name == "ci_activity_load" else whole).count() > 0


def test_a_month_loaded_again_adds_nothing(spark, odd):
    path, month = _path(spark), datetime.date(2026, 2, 1)
    names = [*feeds.FEED_TABLES, "quarantine"]
    found = []
    for _ in range(2):
        feeds.load_month(spark, odd, month, path)
        found.append(sizes(spark, {name: f"{path}/{name}" for name in names}))
    assert found[0] == found[1] and all(found[0].values())
    stored = spark.read.parquet(f"{path}/weather_current_load").drop("month")
    whole = feeds.weather_current_load(spark, odd).filter("month(fetched_at) = 2")
    assert sorted(map(str, stored.collect())) == sorted(map(str, whole.select(*stored.columns).collect()))


def test_a_stream_computes_each_batch_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for first in (0, 10, 20):
        spark.range(first, first + 10, 1, 1).selectExpr("id", "id % 2 AS part").write.mode("append").parquet(landing)
    stream = io.landed(spark, landing, "id long, part long").mapInArrow(counted, "id long, part long")
    io.run_until_caught_up(io.keyed_append_stream(stream, out, str(tmp_path / "checkpoint"), ["id"], "part"))
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(30))
    assert seen.value == 30

"""Replaying a job's writes changes nothing: outbox messages and stream sink batches."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from hearth.sinks.writers import message_id, outbox_append
from hearth.sinks.growing import append_new


def _scratch(spark) -> str:
    base = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(base.replace("file:", ""), exist_ok=True)
    return tempfile.mkdtemp(prefix="replay-", dir=base.replace("file:", ""))


def test_outbox_replay_adds_nothing(spark):
    path = os.path.join(_scratch(spark), "outbox")
    rows = spark.createDataFrame([("u1", 1, "power_loss"), ("u1", 1, "power_loss"), ("u2", 7, "power_restored")],
                                 "device_id string, seq long, kind string")
    messages = rows.select(message_id(F.lit("ups"), "device_id", "seq", "kind").alias("message_id"), "device_id", "kind")
    outbox_append(spark, messages, path)
    outbox_append(spark, messages, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 and stored.select("message_id").distinct().count() == 2


def test_stream_batch_replay_is_idempotent(spark):
    path = os.path.join(_scratch(spark), "sink")
    t = datetime.datetime(2026, 3, 1)
    batch = spark.createDataFrame([(1, "temperature", 20.5, t.date()), (1, "humidity", 40.0, t.date()), (1, "humidity", 40.0, t.date())],
                                  "message_id long, metric string, value double, date date")
    append_new(batch, path, ["message_id", "metric"], "date")
    append_new(batch, path, ["message_id", "metric"], "date")
    later = spark.createDataFrame([(2, "co2", 500.0, t.date())], batch.schema)
    append_new(later, path, ["message_id", "metric"], "date")
    got = sorted((r.message_id, r.metric) for r in spark.read.parquet(path).collect())
    assert got == [(1, "humidity"), (1, "temperature"), (2, "co2")]

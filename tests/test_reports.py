"""Hourly telemetry and composed advisory messages."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from hearth.plans import advisory, telemetry


def test_hourly_particulates(spark, sf001):
    metrics = ["pm2_5", "pm10"]
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW sensor_frames AS SELECT * FROM '{sf001}/sensor_frames.parquet'")
    cols = "device_id, metric, epoch(hour)::BIGINT, readings, min_value, max_value, round(mean_value, 6), last_value"
    want = con.execute(f"SELECT {cols} FROM ({telemetry.PARTICULATE_HOURLY_SQL})").fetchall()
    rows = telemetry.hourly(spark, sf001)
    assert rows.count() == rows.select("device_id", "metric", "hour").distinct().count()
    got = rows.filter(F.col("metric").isin(metrics)).select(
        "device_id", "metric", F.unix_seconds("hour"), "readings", "min_value", "max_value", F.round("mean_value", 6), "last_value"
    )
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_every_metric_is_rolled_up(spark, sf001):
    metrics = {r["metric"] for r in telemetry.hourly(spark, sf001).select("metric").distinct().collect()}
    assert {"battery_level", "load_percentage", "pm10", "temperature", "co2", "cpu_temp"} <= metrics


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_messages_say_what_is_known(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = advisory.message_compose(spark, base).collect()
    assert len(rows) == len({r["alert_id"] for r in rows}) == advisory.notifications_due(spark, base).count() > 0
    for r in rows:
        said = ["severity", "package", "repo", "ecosystem", "current_version", "suggested_version", "breaking_change_risk"]
        parts = [r[c] for c in said] + [r["cve"] if r["kind"] == "new" else f"#{r['reminder_number']}"]
        assert all(p in r["message"] for p in parts if p is not None)
        assert r["severity"] == r["severity"].upper() and r["cve"] and r["current_version"] and r["suggested_version"]

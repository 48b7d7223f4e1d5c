"""Continuous telemetry jobs: the UPS monitor, particulate alerts, sensor readings,
silent-device detection and poll publishing, as Structured Streaming queries.

Each job reads landed files as a stream and writes through a restart-safe
sink, so a job stopped at any micro-batch boundary resumes from its
checkpoint without losing or repeating output.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hearth.operators import telemetry, ups
from hearth.streaming.io import keyed_append_stream, to_files

# Rows arrive at most two days after their poll time; the watermark waits longer.
UPS_LATENESS = "3 days"
UPS_ALERT_SCHEMA = "device_id string, ts timestamp, seq long, kind string, message string"
UPS_STATE_SCHEMA = "buffer string, load_run long, on_battery long, abnormal long"


def _alert_message(device: str, kind: str, load, status) -> str:
    if kind == "sustained_load":
        return f"UPS {device} has carried {load:.1f}% load for over 15 minutes"
    if kind == "power_loss":
        return f"UPS {device} is running on battery"
    if kind == "power_restored":
        return f"UPS {device} is back on mains power"
    return f"UPS {device} has been in status '{status}' for over 10 minutes"


def fold_polls(device: str, polls: list, counters: list[int], interval: int = ups.POLL_INTERVAL_SECONDS) -> list[dict]:
    """Apply the monitor's three counters to polls in (ts, seq) order; returns alerts.

    ``polls`` are ``[ts_micros, seq, load, status]``; ``counters`` (load run,
    on-battery count, abnormal count) are updated in place.
    """
    load_period, loss_period, status_period = 900 // interval + 1, 300 // interval + 1, 600 // interval + 1
    out = []
    for ts, seq, load, status in polls:
        if load is not None and load == load:
            if load > ups.LOAD_LIMIT:
                counters[0] += 1
                if counters[0] % load_period == 0:
                    out.append((ts, seq, "sustained_load", load, status))
            else:
                counters[0] = 0
        if status is None:
            continue
        if status == "OB DISCHRG":
            counters[1] += 1
            if (counters[1] - 1) % loss_period == 0:
                out.append((ts, seq, "power_loss", load, status))
        elif status == "OL CHRG" and counters[1] > 0:
            out.append((ts, seq, "power_restored", load, status))
            counters[1] = 0
        if status not in ("OL", "OB DISCHRG"):
            counters[2] += 1
            if counters[2] % status_period == 0:
                out.append((ts, seq, "abnormal_status", load, status))
    return [
        {"device_id": device, "ts": ts, "seq": seq, "kind": kind, "message": _alert_message(device, kind, load, status)}
        for ts, seq, kind, load, status in out
    ]


def _ups_state_fn(key, frames, state):
    """Buffer a device's polls until the watermark passes them, then fold them in order."""
    device = key[0]
    if state.exists:
        buffer_json, load_run, on_battery, abnormal = state.get
        buffer = {row[1]: row for row in json.loads(buffer_json)}
        counters = [load_run, on_battery, abnormal]
    else:
        buffer, counters = {}, [0, 0, 0]
    for pdf in frames:
        at = pdf["ts"].astype("datetime64[us]").astype("int64")
        for ts, seq, load, status in zip(at.tolist(), *(pdf[c].tolist() for c in ("seq", "load_percentage", "ups_status"))):
            if seq not in buffer:  # else a repeated poll
                buffer[seq] = [ts, seq, load if load == load else None, status if isinstance(status, str) else None]
    watermark_us = state.getCurrentWatermarkMs() * 1000
    ready = sorted((r for r in buffer.values() if r[0] < watermark_us), key=lambda r: (r[0], r[1]))
    rest = [r for r in buffer.values() if r[0] >= watermark_us]
    alerts = fold_polls(device, ready, counters)
    state.update((json.dumps(rest), counters[0], counters[1], counters[2]))
    if rest:
        state.setTimeoutTimestamp(min(r[0] for r in rest) // 1000 + 1)
    out = pd.DataFrame(alerts, columns=["device_id", "ts", "seq", "kind", "message"])
    out["ts"] = pd.to_datetime(out["ts"], unit="us")
    yield out


def ups_alerts(dumps: DataFrame, lateness: str = UPS_LATENESS) -> DataFrame:
    """Streaming UPS alerts, equal to the batch monitor once the watermark has passed every poll."""
    polls = ups.parse_rows(dumps, only=["load_percentage", "ups_status"])
    return polls.withWatermark("ts", lateness).groupBy("device_id").applyInPandasWithState(
        _ups_state_fn, UPS_ALERT_SCHEMA, UPS_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_ups_monitor(dumps: DataFrame, out: str, checkpoint: str, every: str | None = None) -> list[StreamingQuery]:
    """Start the alert stream and the points stream (complete polls, partitioned by day)."""
    alerts = to_files(ups_alerts(dumps), f"{out}/alerts", f"{checkpoint}/alerts", every=every)
    points = ups.complete_polls(_distinct_polls(dumps)).withColumn("date", F.to_date("ts"))
    points_q = to_files(points, f"{out}/points", f"{checkpoint}/points", ["date"], every=every)
    return [alerts, points_q]


def _distinct_polls(dumps: DataFrame, lateness: str = UPS_LATENESS) -> DataFrame:
    """Parsed polls, each (device_id, seq) once. Copies share their poll time, and polls
    arrive at most two days late, so de-duplication state is kept only within the watermark."""
    return ups.parse_rows(dumps.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["device_id", "seq"]))


def air_alerts(frames: DataFrame) -> DataFrame:
    """Threshold alerts per frame; repeated frames are removed at the sink."""
    alerts = telemetry.air_threshold_alerts(telemetry.particulate_readings(frames, distinct=False))
    return alerts.withColumn("date", F.to_date("ts"))


def start_air_alerts(frames: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return keyed_append_stream(air_alerts(frames), out, checkpoint, ["device_id", "seq"], "date", every)


def readings(messages: DataFrame) -> DataFrame:
    return telemetry.sensor_readings(messages, distinct=False).withColumn("date", F.to_date("received_at"))


def start_readings(messages: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Route sensor topics to typed readings; redelivered message ids are dropped at the sink."""
    return keyed_append_stream(readings(messages), out, checkpoint, ["message_id", "metric"], "date", every)


HEARTBEAT_SCHEMA = "device_id string, kind string, silent_from timestamp, silent_until timestamp, gap_seconds long"


def _heartbeat_state_fn(key, frames, state, timeout_us: int = telemetry.HEARTBEAT_TIMEOUT_SECONDS * 1_000_000):
    """Keep the device's last contact; report a silence while it lasts, and again when it ends."""
    device = key[0]
    last, told = state.get if state.exists else (None, False)
    rows = []
    if state.hasTimedOut:
        rows.append((device, "silent", last, None, None))
        state.update((last, True))
    else:
        for t in sorted({int(pd.Timestamp(t).value // 1000) for pdf in frames for t in pdf["received_at"]}):
            if last is not None and t <= last:
                continue  # a redelivery or an already-seen contact
            if last is not None and t - last > timeout_us:
                rows.append((device, "gap", last, t, (t - last) // 1_000_000))
            last, told = t, False
        state.update((last, told))
        if not told:
            state.setTimeoutTimestamp(max((last + timeout_us) // 1000, state.getCurrentWatermarkMs()) + 1)
    out = pd.DataFrame(rows, columns=["device_id", "kind", "silent_from", "silent_until", "gap_seconds"])
    out["silent_from"] = pd.to_datetime(out["silent_from"], unit="us")
    out["silent_until"] = pd.to_datetime(out["silent_until"], unit="us")
    yield out


def heartbeat_events(messages: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Silences longer than the timeout: a ``silent`` row once the other devices' messages show
    that a device has stopped, and a ``gap`` row with both ends when it is heard again."""
    m = messages.select("device_id", "received_at").withWatermark("received_at", lateness)
    return m.groupBy("device_id").applyInPandasWithState(
        _heartbeat_state_fn, HEARTBEAT_SCHEMA, "last long, told boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_heartbeat(messages: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return to_files(heartbeat_events(messages), out, checkpoint, every=every)


def silences_as_of(events: DataFrame, as_of, timeout_seconds: int = telemetry.HEARTBEAT_TIMEOUT_SECONDS) -> DataFrame:
    """The heartbeat stream's silences at a point in time; those without an end last until ``as_of``."""
    gaps = events.filter("kind = 'gap'").drop("kind")
    open_ = events.filter("kind = 'silent'").join(gaps, ["device_id", "silent_from"], "left_anti")
    gap = F.unix_micros(as_of) - F.unix_micros("silent_from")
    lasting = open_.filter(gap > timeout_seconds * 1_000_000).select(
        "device_id", "silent_from", as_of.alias("silent_until"), F.floor(gap / 1_000_000).cast("long").alias("gap_seconds")
    )
    return gaps.unionByName(lasting).dropDuplicates(["device_id", "silent_from"])


def publish_messages(dumps: DataFrame) -> DataFrame:
    """One JSON message per complete poll on the device's topic, keyed ``device#seq``."""
    polls = ups.complete_polls(_distinct_polls(dumps))
    payload = F.to_json(F.struct(*[F.col(f) for _, f in ups.STATUS_FIELDS]))
    return polls.select(
        F.concat(F.col("device_id"), F.lit("#"), F.col("seq").cast("string")).alias("message_id"),
        F.concat(F.lit("ups/"), F.col("device_id")).alias("topic"),
        "device_id", "seq", payload.alias("payload"),
        F.to_date("ts").alias("date"),
    )


def start_publish(dumps: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Publish each complete poll once per message id, across restarts and redeliveries
    (watermark-scoped de-duplication and the exactly-once file sink)."""
    return to_files(publish_messages(dumps), out, checkpoint, ["date"], every=every)

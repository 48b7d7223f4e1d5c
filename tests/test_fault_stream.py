"""The stream of repeated faults equals its batch jobs, however messages land."""

from __future__ import annotations

import datetime
import json
import random
from types import SimpleNamespace

import pandas as pd
from hearth.streaming import faults
from hearth.streaming.io import landed, run_until_caught_up

SCHEMA = "message_id long, device_id string, topic string, received_at timestamp, seq long, payload string"
START = datetime.datetime(2026, 1, 1)


def _messages() -> list[tuple]:
    """Made-up reads of two gas nodes and a plug: failures, errors, broken payloads and equal times."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        device, topic = rng.choice([("g1", "sensors/gas/g1"), ("g2", "sensors/gas/g2"), ("p", "power/plug/p")])
        error = {"status": "error", "error_kind": rng.choice(["device", "publish"])}
        payload = json.dumps(error if rng.random() < 0.8 else {"power_usage": 1}) if rng.random() < 0.97 else "{"
        rows.append((i, device, topic, START + datetime.timedelta(seconds=10 * (i // 3)), 1000 - i, payload))
    return rows


def test_only_messages_that_may_count_are_remembered(spark, tmp_path):
    # made-up messages: an hour of heartbeats, then one error with escapes in it
    rows = [(i, "h", "heartbeat/h", START + datetime.timedelta(seconds=i), i, "{}") for i in range(3600)]
    rows += [(4000 + i, "p", "power/plug/p", START, i, '{"status": "\\u0065rror", "error_kind": "device"}') for i in range(37)]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(landing)
    stream = landed(spark, landing, spark.createDataFrame([], SCHEMA).schema)
    query = faults.start_fault_alerts(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    run_until_caught_up(query)
    kept = [s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"] if s["operatorName"] == "dedupeWithinWatermark"]
    assert sum(kept) == 37
    # the heartbeats have moved the clock on, so the errors are counted
    assert [r["message_id"] for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [4036]


class Store:
    """A made-up state store in memory that counts the calls for its counters."""

    def __init__(self):
        self.rows, self.map, self.calls = [], {}, 0

    def getListState(self, *_):
        return SimpleNamespace(appendList=self.rows.extend, get=lambda: iter(self.rows), clear=self.rows.clear)

    def getMapState(self, *_):
        return self

    def registerTimer(self, _):
        pass

    def _called(self, result=None):
        self.calls += 1
        return result

    def iterator(self):
        return self._called(iter(list(self.map.items())))

    def containsKey(self, key):
        return self._called(key in self.map)

    def getValue(self, key):
        return self._called(self.map.get(key))

    def updateValue(self, key, value):
        self._called(self.map.update({key: value}))


def test_counters_are_stored_once_however_many_messages_wait():
    store, counters = Store(), faults.FaultCounters()
    counters.init(store)
    clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: 2_000_000_000_000)
    found = []
    for start in (0, 503):
        # made-up reads that all fail, in two rounds
        reads = pd.DataFrame({"received_at": START, "seq": range(start, start + 503), "message_id": range(start, start + 503), "fault": faults.READ, "failed": True})
        list(counters.handleInputRows(("g",), iter([reads]), clock))
        found += [m for alerts in counters.handleExpiredTimer(("g",), clock, None) for m in alerts["message_id"]]
    assert found == list(range(4, 1006, 5))
    assert store.calls <= 4

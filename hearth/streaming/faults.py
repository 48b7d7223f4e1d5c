"""Repeated faults of gas sensors and smart plugs, counted while messages land.

Each device keeps its messages until the clock, which all devices' messages move on, has passed
them. They are then counted in the order of their arrival, so neither the size of the batches nor a restart
between them changes an alert. Copies of a message carry its time and are dropped before, or come after the clock.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from hearth.functions import jsonv
from hearth.operators.telemetry import GAS_FAILURE_PERIOD, PLUG_ERROR_LIMIT, on_topics, parsed_messages
from hearth.streaming.io import keyed_append_stream

ALERTS = "device_id string, fault string, message_id long, received_at timestamp"
TOPICS = ["sensors/gas/", "power/plug/"]
#: The counter of failed reads, which a good one sets back; all others only rise.
READ = "read"
#: Holds the counters of every device; the default store can't keep lists and timers.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FaultCounters(StatefulProcessor):
    """The counters of one device, and its messages that the clock has not passed yet."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "at long, seq long, message_id long, fault string, failed boolean")
        self.counts = handle.getMapState("counts", "fault string", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            at = batch["received_at"].astype("datetime64[us]").astype("int64")
            self.waiting.appendList(list(zip(at.tolist(), *(batch[c].tolist() for c in ("seq", "message_id", "fault", "failed")))))
            self.handle.registerTimer(int(at.max()) // 1000 + 1)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted(tuple(row) for row in self.waiting.get())
        alerts = []
        # each call to the store is a message to another process, so counters are read and written once, not for each row
        counts = {fault: n for (fault,), (n,) in self.counts.iterator()}
        for at, _, message_id, fault, failed in (row for row in waiting if row[0] < passed):
            n = counts[fault] = counts.get(fault, 0) + 1 if failed else 0
            if failed and n % (GAS_FAILURE_PERIOD if fault == READ else PLUG_ERROR_LIMIT + 1) == 0:
                alerts.append((key[0], fault, message_id, at))
        for fault, n in counts.items():
            self.counts.updateValue((fault,), (n,))
        rest = [row for row in waiting if row[0] >= passed]
        if rest:
            self.waiting.put(rest)
        else:
            self.waiting.clear()
        found = pd.DataFrame(alerts, columns=["device_id", "fault", "message_id", "received_at"])
        found["received_at"] = pd.to_datetime(found["received_at"], unit="us")
        yield found

    def close(self) -> None:
        pass


def fault_alerts(messages: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Every fifth failed read in a row, and every 37th device and publish error of a plug."""
    # Only messages that may count are remembered, but all move the clock on. Spark would apply a filter that doesn't
    # look at the time before it reads the clock; no message is as old as the year 1.
    counting = on_topics(TOPICS) | (F.col("received_at") < F.lit("0001-01-01").cast("timestamp"))
    once = messages.withWatermark("received_at", lateness).filter(counting).dropDuplicatesWithinWatermark(["message_id"])
    gas = F.col("topic").startswith("sensors/gas/")
    # a plug's message counts only if its status is "error", which its text then has in it, plainly or with escapes
    telling = gas | F.col("payload").contains("error") | F.col("payload").contains("\\")
    parsed = parsed_messages(once.filter(telling), TOPICS, distinct=False).filter(F.col("v").isNotNull())
    fault = F.when(gas, F.lit(READ)).otherwise(F.coalesce(jsonv.text(F.col("v"), "$.error_kind"), F.lit("unknown")))
    counted = parsed.filter(gas | F.col("failed")).select("device_id", "received_at", "seq", "message_id", fault.alias("fault"), "failed")
    return counted.groupBy("device_id").transformWithStateInPandas(FaultCounters(), ALERTS, "append", "eventTime")


@contextmanager
def lists_and_timers(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context can keep lists and timers; the setting stays in their checkpoints."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_fault_alerts(messages: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start the stream. A batch that is written again after a failure adds no alert twice."""
    with lists_and_timers(messages.sparkSession):
        return keyed_append_stream(fault_alerts(messages), out, checkpoint, ["message_id"], every=every)

"""Messages are sent until they arrive, and never after that."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from hearth.sinks.growing import append_new
from hearth.streaming import dispatch
from hearth.streaming.io import run_until_caught_up

DAY = datetime.datetime(2026, 1, 31)


class Moody:
    """A made-up webhook that is down for the first send of each tenth record."""

    def send(self, channels, texts):
        down = lambda record, again: not again and record % 10 == 0
        return [(500, "") if down(int(re.search(r"record (\d+)", t)[1]), "sent again" in t) else (200, "ok") for t in texts]


class Down:
    """A made-up webhook that answers, but takes nothing."""

    def send(self, channels, texts):
        return [(200, "busy") for _ in texts]


def test_messages_are_sent_until_they_arrive(spark, tmp_path):
    outbox, sends, checkpoint = (str(tmp_path / name) for name in ("outbox", "sends", "checkpoint"))

    def queue(records):
        alerts = spark.createDataFrame([("d", r, DAY + datetime.timedelta(days=r)) for r in records], "device_id string, seq long, ts timestamp")
        append_new(dispatch.outbox_messages(alerts, F.lit("test"), "seq", "ts", F.lit("made up")), f"{outbox}/monitor=test", ["message_id"], "month")

    def run(sender):
        run_until_caught_up(dispatch.start_dispatch(spark, outbox, sends, sender, checkpoint))
        return {r["record_id"]: (r["attempts"], r["delivered"]) for r in dispatch.message_states(spark, sends).collect()}

    assert run(Moody()) == {}
    queue(range(12))
    assert run(Moody()) == {r: (1, r % 10 > 0) for r in range(12)}
    queue(range(5, 15))  # found again, and three new ones
    assert run(Down()) == {r: (2, False) if r % 10 == 0 else (1, r < 12) for r in range(15)}
    want = {r: (3 if r % 10 == 0 else 2 if r > 11 else 1, True) for r in range(15)}
    assert run(Moody()) == want
    assert run(Moody()) == want  # nothing waits

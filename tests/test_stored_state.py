"""State that a later run finds again."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F

from hearth.plans import cycles
from hearth.plans.common import Run
from hearth.session import shared_dir
from hearth.sinks.versions import StoredTable
from hearth.sources.tables import read_table


def test_versions_follow_one_another(spark):
    name = uuid.uuid4().hex
    assert StoredTable(spark, name).current() is None
    StoredTable(spark, name).replace(spark.range(3))
    assert StoredTable(spark, name).current().count() == 3
    StoredTable(spark, name).append(spark.range(2, 6), ["id"])
    assert sorted(r["id"] for r in StoredTable(spark, name).current().collect()) == list(range(6))
    StoredTable(spark, name).replace(spark.range(1))
    assert StoredTable(spark, name).current().count() == 1


def test_a_second_run_sends_no_message_again(spark):
    job = uuid.uuid4().hex
    for _ in range(2):
        Run(spark, job).notify(spark.range(5), "page", "id", "alert", ["id"])
    assert spark.read.parquet(f"{shared_dir(spark)}/hearth/outbox/{job}").count() == 5


def test_the_next_review_cycle_takes_other_requests(spark, odd):
    first, second = ({r["request_id"] for r in cycles.page_review_cycle(spark, odd, k=3).collect()} for _ in range(2))
    assert len(first) == 3 and not first & second


def _replayed(requests, claims):
    """Every state of the backlog, claim by claim."""
    wait = datetime.timedelta(minutes=15)
    now = {r["request_id"]: [0, None, "pending", r["available_at"], r["requested_at"]] for r in requests}
    most = {r["request_id"]: r["max_attempts"] for r in requests}
    yield from ((i, *s) for i, s in now.items())
    for c in sorted({c["claim_id"]: c for c in claims}.values(), key=lambda c: (c["claimed_at"], c["claim_id"])):
        s = now.get(c["request_id"])
        if s is None or s[2] != "pending" or s[3] > c["claimed_at"] or s[0] >= most[c["request_id"]]:
            continue
        s[0], s[1], s[4] = s[0] + 1, c["run_id"], c["finished_at"] or c["claimed_at"]
        if c["finished_at"] is None:
            s[2] = "in_progress"
        elif c["error"] is None:
            s[2] = "completed"
        elif s[0] >= most[c["request_id"]]:
            s[2] = "failed"
        else:
            s[3] = c["finished_at"] + wait
        yield c["request_id"], *s


def test_backlog_replay(spark, odd, sf001):
    for folder in (odd, sf001):
        got = cycles.review_backlog_state(spark, folder)
        want = _replayed(*(read_table(spark, folder, t).collect() for t in ("review_requests", "review_claims")))
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        stored = StoredTable(spark, "review_backlog", folder).current()
        assert stored.count() == got.select("request_id").distinct().count()
        assert stored.filter(F.size("errors") > F.col("attempts")).count() == 0


class CountingSender:
    """Accepts every message and leaves a file for each."""

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, channels, texts):
        for _ in texts:
            open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
        return [(200, "ok")] * len(texts)


def test_cycles_send_each_message_once(spark, odd, tmp_path):
    base = str(tmp_path / "tables")  # made up: a copy under another name, so that no other test has sent its messages
    os.symlink(odd, base)
    for cycle in (cycles.page_reminder_cycle, cycles.advisory_notification_cycle):
        sent = []
        folder = tmp_path / cycle.__name__
        folder.mkdir()
        for _ in range(2):
            cycle(spark, base, CountingSender(str(folder))).collect()
            sent.append(len(os.listdir(folder)))
        assert sent[0] == sent[1] > 0

"""Watch rules, verdict timelines, reminders, notification folding and stage rollups on built rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from hearth.operators import advisory, pages, runs

T = datetime.datetime(2026, 3, 1)


def h(n):
    return T + datetime.timedelta(hours=n)


TARGET_SCHEMA = ("page_key string, url string, enabled boolean, css_selectors array<string>, include_text_patterns array<string>, "
                 "reminder_interval_minutes int, max_reminders int, desired_state_description string, undesired_state_description string")


def test_watch_target_defaults_and_reasons(spark):
    rows = [
        ("a", "https://shop.example/a", None, None, None, None, None, None, None),
        ("b", "shop.example/b", True, [], [], 0, -1, None, None),
        ("c", "ftp://shop.example/c", False, [], [], 5, 1, None, None),
        ("d", "https://shop.example/d", True, [], [], 5, 1, None, None),
        ("d", "https://shop.example/d", True, [], [], 5, 1, None, None),
        ("e", "https://shop.example/e", True, [], [], 5, 1, None, None),
        ("e", "https://shop.example/e2", True, [], [], 5, 1, None, None),
    ]
    got = {r.page_key: r for r in pages.normalize_targets(spark.createDataFrame(rows, TARGET_SCHEMA)).collect()}
    a = got["a"]
    assert (a.enabled, a.css_selectors, a.include_text_patterns, a.reminder_interval_minutes, a.max_reminders, a.valid) == (True, [], [], 60, 0, True)
    assert got["b"].reasons == ["bad_url", "bad_interval", "bad_cap"]
    assert got["c"].reasons == ["bad_url"]
    assert got["d"].valid and got["e"].reasons == ["duplicate_key"]


DECIDED_SCHEMA = "review_id long, page_key string, fetch_id long, reviewed_at timestamp, page_status string"


def test_timeline_runs_and_since_times(spark):
    rows = [(1, "p", 10, h(1), "unknown"), (2, "p", 11, h(2), "desired"), (3, "p", 12, h(3), "desired"),
            (4, "p", 13, h(4), "undesired"), (5, "p", 14, h(5), None), (6, "p", 15, h(6), "desired")]
    tl = pages.state_timeline(spark.createDataFrame(rows, DECIDED_SCHEMA)).orderBy("reviewed_at").collect()
    assert [(r.review_id, r.previous_status, r.state_changed_at, r.desired_since, r.undesired_since) for r in tl] == [
        (1, None, h(1), None, None), (2, "unknown", h(2), h(2), None), (3, "desired", h(2), h(2), None),
        (4, "desired", h(4), None, h(4)), (6, "undesired", h(6), h(6), None),
    ]


def test_reminders_due_rules(spark):
    applied = spark.createDataFrame([("p1", "desired"), ("p2", "desired"), ("p3", "desired"), ("p4", "desired"), ("p5", "undesired"), ("p6", "desired")],
                                    "page_key string, current_status string")
    targets = pages.normalize_targets(spark.createDataFrame([
        ("p1", "https://x.example/1", True, [], [], 60, 2, None, None),
        ("p2", "https://x.example/2", True, [], [], 60, 0, None, None),
        ("p3", "https://x.example/3", True, [], [], 60, 0, None, None),
        ("p4", "https://x.example/4", True, [], [], 60, 0, None, None),
        ("p6", "https://x.example/6", False, [], [], 60, 0, None, None),
    ], TARGET_SCHEMA))
    as_of = F.to_timestamp(F.lit("2026-03-01 10:00:00"))
    state = spark.createDataFrame([("p1", h(0), 2), ("p2", None, 0), ("p3", h(9), 1), ("p4", h(9) + datetime.timedelta(minutes=1), 1)],
                                  "page_key string, last_reminder_sent_at timestamp, reminder_count int")
    got = {r.page_key: (r.decision, r.due) for r in pages.reminders_due(applied, targets, state, as_of).collect()}
    assert got == {"p1": ("cap_reached", False), "p2": ("first_reminder", True), "p3": ("reminder_interval_elapsed", True),
                   "p4": ("reminder_not_due", False), "p6": ("no_rule", False)}


DELIVERY_SCHEMA = ("delivery_id long, message_id string, channel string, subject_kind string, subject_key string, "
                   "message_type string, attempted_at timestamp, http_status int, response_body string")


def test_notification_fold(spark):
    life = spark.createDataFrame([("r#1",), ("r#2",), ("r#3",)], "alert_id string")
    d = [
        (1, "m1", "c", "advisory", "r#1", "new", h(1), 200, "ok"),
        (2, "m2", "c", "advisory", "r#1", "reminder", h(2), 200, "ok"),
        (3, "m2", "c", "advisory", "r#1", "reminder", h(3), 200, "ok"),       # a retry of a delivered message
        (4, "m3", "c", "advisory", "r#1", "reminder", h(4), 200, "not ok"),   # 200 without ok is not a delivery
        (5, "m4", "c", "advisory", "r#1", "reminder", h(5), 200, "ok"),
        (6, "m5", "c", "advisory", "r#2", "reminder", h(1), 200, "ok"),
        (7, "m6", "c", "page", "r#3", "new", h(1), 200, "ok"),
    ]
    got = {r.alert_id: (r.notified_at, r.last_message_at, r.reminder_count)
           for r in advisory.notification_state(life, spark.createDataFrame(d, DELIVERY_SCHEMA)).collect()}
    assert got == {"r#1": (h(1), h(5), 2), "r#2": (None, h(1), 1), "r#3": (None, None, 0)}


def test_outbox_effective_status(spark):
    d = [(1, "m1", "c", "device", "u1", "power_loss", h(1), 500, "err"), (2, "m1", "c", "device", "u1", "power_loss", h(2), 200, "nope"),
         (3, "m2", "c", "device", "u2", "power_loss", h(1), None, None), (4, "m2", "c", "device", "u2", "power_loss", h(2), 200, "ok")]
    got = {r.message_id: (r.attempts, r.delivered, r.first_delivered_at, r.last_status) for r in advisory.outbox_settlement(spark.createDataFrame(d, DELIVERY_SCHEMA)).collect()}
    assert got == {"m1": (2, False, None, 400), "m2": (1, True, h(2), 200)}


STAGE_SCHEMA = ("event_id long, run_id string, pipeline string, target_key string, stage string, event_at timestamp, "
                "metadata map<string,string>, error string, warning string")


def test_rollup_merges_metadata_in_order(spark):
    ev = [(1, "r", "advisory_review", "repo::go::pkg::a", "select", h(1), {"attempt": "1", "alert_count": "3"}, None, None),
          (2, "r", "advisory_review", "repo::go::pkg::a", "model_call", h(2), {"latency_ms": "1500"}, "e1", None),
          (3, "r", "advisory_review", "repo::go::pkg::a", "notify", h(3), {"attempt": "2", "result": "reviewed"}, "e2", "w"),
          (3, "r", "advisory_review", "repo::go::pkg::a", "notify", h(3), {"attempt": "2", "result": "reviewed"}, "e2", "w"),
          (4, "r", "advisory_review", "other::npm::x::b", "select", h(1), {"alert_count": "2"}, None, None)]
    df = spark.createDataFrame(ev, STAGE_SCHEMA)
    rolled = {r.target_key: r for r in runs.rollup(df).collect()}
    a = rolled["repo::go::pkg::a"]
    assert (a.last_stage, a.stage_count, a.metadata, a.errors, a.warnings, a.duration_seconds, a.result) == (
        "notify", 3, {"attempt": "2", "alert_count": "3", "latency_ms": "1500", "result": "reviewed"}, ["e1", "e2"], ["w"], 7200.0, "reviewed")
    assert rolled["other::npm::x::b"].result == "incomplete"
    s = runs.review_summary(runs.rollup(df), df).first()
    assert (s.groups, s.alerts_fetched, s.reviewed, s.failed, s.repositories, s.mean_model_seconds, s.status) == (
        2, 5, 1, 0, ["other", "repo"], 1.5, "success")

"""Model replies, result alignment, backlog settling, conditional fetching and delivery."""

from __future__ import annotations

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators import advisory, delivery, enrich, fetch, pages

T = datetime.datetime(2026, 3, 1)


def _align_loop(alert_ids, paths, results):
    """The alignment rules as a plain loop; returns {alert_id: (status, saved, result index)}."""
    out = {}
    if len(results) > len(paths):
        return {a: ("failed_overshoot", False, None) for a in alert_ids}
    by_path = {}
    for i, r in enumerate(results):
        by_path[r] = i
    fallback = 0 if (len(results) < len(paths) and len(results) == 1) else None
    failed = False
    for a, p in zip(alert_ids, paths):
        if p in by_path:
            idx, status = by_path[p], "matched"
        elif fallback is not None:
            idx, status = fallback, "fallback"
        else:
            idx, status = None, "unmatched"
        if idx is None:
            failed = True
        saved = idx is not None and not failed
        if status == "fallback" and failed:
            status = "after_failure"
        out[a] = (status, saved, idx if saved else None)
    return out


def test_alignment_matches_loop(spark):
    rng = random.Random(7)
    groups, want = [], {}
    for g in range(300):
        n = rng.randint(1, 4)
        alert_ids = [f"g{g}#{i}" for i in range(n)]
        paths = [rng.choice(["a", "b", "c", None]) for _ in range(n)]
        results = [rng.choice(["a", "b", "c", "d"]) for _ in range(rng.randint(0, 5))]
        groups.append((f"g{g}", alert_ids, paths, [{"manifest_path": p, "idx": i} for i, p in enumerate(results)]))
        want.update(_align_loop(alert_ids, paths, results))
    df = spark.createDataFrame(groups, "request_id string, alert_ids array<string>, manifest_paths array<string>, "
                                       "results array<struct<manifest_path:string, idx:int>>")
    got = {r.alert_id: (r.status, r.saved, r.result.idx if r.result else None) for r in advisory.align_results(df).collect()}
    assert got == want


def test_reply_validation(spark):
    replies = spark.createDataFrame([
        ("1", "m", json.dumps({"desired_state_found": True, "confidence": "high", "summary": "s", "reasoning": "r",
                               "recommended_action": "alert", "page_status": "desired", "event_type": "e"}), None, 5),
        ("2", "m", None, "TimeoutError: read timed out", 5),
        ("3", "m", "   ", None, 5),
        ("4", "m", "{not json", None, 5),
        ("5", "m", json.dumps({"desired_state_found": "yes"}), None, 5),
    ], enrich.REPLY_SCHEMA)
    got = {r.request_id: (r.error, r.result.page_status if r.result else None)
           for r in enrich.validate_replies(replies, enrich.PAGE_VERDICT_SCHEMA, enrich.PAGE_VERDICT_DDL).collect()}
    assert got == {"1": (None, "desired"), "2": ("transport_error", None), "3": ("empty_reply", None),
                   "4": ("invalid_json", None), "5": ("schema_mismatch", None)}


def test_settle_policies(spark):
    attempts = spark.createDataFrame([
        (1, "p", T, False, "timeout"), (1, "p", T + datetime.timedelta(minutes=20), True, None),
        (2, "q", T, False, "bad json"),
        (3, "r", T, False, "e1"), (3, "r", T, False, "e2"), (3, "r", T, False, "e3"), (3, "r", T, False, "e4"), (3, "r", T, False, "e5"),
    ], "request_id long, page_key string, attempted_at timestamp, ok boolean, error string")
    backoff = {r.request_id: (r.attempts, r.status, r.errors, r.available_at) for r in pages.settle_backlog(attempts).collect()}
    assert backoff[1] == (2, "completed", ["timeout"], None)
    assert backoff[2] == (1, "pending", ["bad json"], T + datetime.timedelta(minutes=15))
    assert backoff[3][:2] == (5, "failed") and backoff[3][3] is None
    live = {r.request_id: (r.status, r.available_at) for r in pages.settle_backlog(attempts, policy="live").collect()}
    assert live[2] == ("failed", T)


def test_conditional_fetch_keeps_validators(spark):
    requests = spark.createDataFrame([
        ("a", "https://x.example/a", 'W/"1"', None, 200, "https://x.example/a", 'W/"1"', "Mon", "<p>a</p>", None),
        ("b", "https://x.example/b", 'W/"1"', "Sun", 200, "https://x.example/b", 'W/"2"', "Tue", "<p>b</p>", None),
        ("c", "https://x.example/c", None, None, None, None, None, None, None, "timeout"),
    ], "page_key string, url string, etag string, last_modified string, recorded_status int, recorded_final_url string, "
       "recorded_etag string, recorded_last_modified string, recorded_html string, recorded_error string")
    got = {r.page_key: (r.http_status, r.etag, r.last_modified, r.html, r.not_modified)
           for r in fetch.conditional_fetch(requests, fetch.ReplayTransport(), F.lit(T)).collect()}
    assert got == {"a": (304, 'W/"1"', None, None, True), "b": (200, 'W/"2"', "Tue", "<p>b</p>", False),
                   "c": (None, None, None, None, False)}


class _FlakySender:
    def send(self, channels, texts):
        return [(200, "ok") if "good" in t else (200, "rate limited") for t in texts]


def test_delivery_skips_delivered_messages(spark):
    messages = spark.createDataFrame([("m1", "#c", "page", "p1", "alert", "good"), ("m2", "#c", "page", "p2", "alert", "bad"),
                                      ("m3", "#c", "page", "p3", "alert", "good")],
                                     "message_id string, channel string, subject_kind string, subject_key string, message_type string, text string")
    log = spark.createDataFrame([("m3", 200, "ok")], "message_id string, http_status int, response_body string")
    got = {r.message_id: (r.http_status, r.response_body) for r in delivery.deliver(messages, log, _FlakySender(), F.lit(T)).collect()}
    assert got == {"m1": (200, "ok"), "m2": (200, "rate limited")}


def test_advisory_replies_have_one_schema(spark):
    """The offline reviewer's answers pass the check that recorded replies go through; a short answer doesn't."""
    payload = {"package_name": "p", "ecosystem": "npm", "worst_severity": "high", "first_patched_version": "2.0",
               "alerts": [{"alert_id": "r#1", "manifest_path": "a"}, {"alert_id": "r#2", "manifest_path": "b"}]}
    requests = spark.createDataFrame([("1", json.dumps(payload))], "request_id string, payload string")
    replies = enrich.call_model(requests, "", enrich.AdvisoryRuleReviewer())
    (row,) = enrich.validate_replies(replies, enrich.ADVISORY_RESULT_SCHEMA, enrich.ADVISORY_RESULT_DDL).collect()
    assert row.error is None
    assert [(r.alert_id, r.manifest_path, r.recommendation, r.severity) for r in row.result.results] == [
        ("r#1", "a", "apply_with_testing", "high"), ("r#2", "b", "apply_with_testing", "high")]
    short = replies.withColumn("reply", F.lit('{"results": [{"manifest_path": "a", "recommendation": "upgrade"}]}'))
    assert enrich.validate_replies(short, enrich.ADVISORY_RESULT_SCHEMA, enrich.ADVISORY_RESULT_DDL).first().error == "schema_mismatch"


class _CountingReviewer:
    """Answers every request with the number of requests that came with it."""

    model = enrich.RULE_REVIEWER

    def complete(self, prompts, payloads):
        return [(str(len(payloads)), None)] * len(payloads)


def test_model_gets_few_requests_at_once(spark):
    requests = spark.range(250).select(F.col("id").cast("string").alias("request_id"), F.lit("{}").alias("payload")).coalesce(1)
    replies = enrich.call_model(requests, "", _CountingReviewer()).collect()
    assert sorted(int(r.request_id) for r in replies) == list(range(250))
    assert {int(r.reply) for r in replies} == {enrich.REQUESTS_AT_ONCE, 250 % enrich.REQUESTS_AT_ONCE}


def test_only_approved_models_get_data(spark):
    client = enrich.HttpModelClient("http://localhost", "someone-elses-model")
    requests = spark.createDataFrame([("1", "{}")], "request_id string, payload string")
    with pytest.raises(ValueError, match="not approved"):
        enrich.call_model(requests, "", client)

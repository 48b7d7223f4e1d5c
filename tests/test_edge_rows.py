"""Odd but legal inputs, made up for the tests, and rows that must not get lost."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from hearth.functions import jsonv
from hearth.operators import enrich, pages, rates
from hearth.operators.sequence import Cumulative, Counter, cumulative, next_time, running_counters
from hearth.plans import advisory, cycles
from hearth.plans import pages as page_jobs
from hearth.sources.tables import read_table

T = datetime.datetime(2026, 1, 5, 10)


@pytest.mark.parametrize(
    "body,accepted",
    [
        ('{"a":1}\n', True), (' {"a": [1, 2]} ', True), ("5", True), ("null", True), ('"x"', True), ('{"a":1,"a":2}', True),
        ('{"a":1}{"b":2}', False), ("5 oops", False), ('{"a":1}, {"b":2}', False), ("1], [2", False), ('1}, {"v":2', False),
        ('{"a":', False), ("", False), ("[1,]", False), ("{} x", False),
    ],
)
def test_exactly_one_json_document(spark, body, accepted):
    row = spark.createDataFrame([(body,)], "body string").select(jsonv.parsed(F.col("body")).isNotNull()).first()
    assert row[0] == accepted


def test_rows_with_null_keys_are_kept(spark):
    df = spark.createDataFrame([(None, T, 1), (None, T + datetime.timedelta(days=2), 2), ("k", T, 3)], "k string, t timestamp, v int")
    assert cumulative(df, ["k"], ["t"], "t", [Cumulative("before", F.col("v"))]).count() == 3
    assert running_counters(df, ["k"], ["t"], "t", [Counter("n", F.lit(True))]).count() == 3
    assert next_time(df, ["k"], "t").count() == 3


def test_quoted_csv_headers_and_cells(spark):
    head = ",".join(f'"{name}"' for name, _, _ in rates.TENORS)
    body = f'"Date",{head},"a, note"\r\n"01/05/2026",{",".join(["1.5"] * len(rates.TENORS))},"x, ""y"""\n'
    df = spark.createDataFrame([(1, "c", T, body)], "payload_id long, target string, fetched_at timestamp, body string")
    row = rates.yield_csv_rows(df).first()
    assert row["date"] == datetime.date(2026, 1, 5) and all(row[c] == 1.5 for c in rates.TENOR_COLUMNS)


def test_watch_urls(spark):
    good = ["https://my_shop.example/a", "https://shop.example/a?q=[x]|y", "HTTP://x", "http://u@h:80/"]
    bad = ["shop.example", "ftp://x/", "https:///a", "https://:80/", "https://?q"]
    target = spark.createDataFrame([(u,) for u in good + bad], "url string").select(
        F.col("url").alias("page_key"), "url", F.lit(True).alias("enabled"), F.lit(None).cast("array<string>").alias("css_selectors"),
        F.lit(None).cast("array<string>").alias("include_text_patterns"), F.lit(5).alias("reminder_interval_minutes"), F.lit(0).alias("max_reminders"),
        F.lit("").alias("desired_state_description"), F.lit("").alias("undesired_state_description"),
    )
    assert {r["url"] for r in pages.normalize_targets(target).filter("valid").collect()} == set(good)


def test_every_queued_crawl_has_a_request(spark, odd):
    decided = page_jobs.page_change_detect(spark, odd)
    assert page_jobs.page_review_queue(spark, odd).count() == decided.filter("queued").count()


def test_every_research_attempt_is_settled(spark, sf001):
    from hearth.operators import runs

    attempts = runs.rollup(read_table(spark, sf001, "run_stages")).filter("pipeline = 'page_research'").count()
    assert cycles.review_backlog_settle(spark, sf001).agg(F.sum("attempts")).first()[0] == attempts


def test_alert_groups_without_a_package_reach_the_model(spark):
    life = spark.createDataFrame(
        [("r#1", "r", 1, None, None, "open", True, "high", "m", None), ("r#2", "r", 2, "p", "npm", "open", True, "low", "m", "2.0")],
        "alert_id string, repo string, alert_number int, package_name string, ecosystem string, status string, needs_review boolean, "
        "severity string, manifest_path string, first_patched_version string",
    )
    assert cycles._advisory_requests(life, None).count() == 2


def _result(**changes):
    words = {name: "x" for name in (
        "alert_id", "manifest_path", "package", "ecosystem", "cve_summary", "usage_in_codebase", "breaking_change_rationale",
        "suggested_pr_description", "risk_summary", "reasoning")}
    levels = {"severity": "high", "priority": "low", "breaking_change_risk": "medium", "confidence": "low", "recommendation": "defer"}
    return words | levels | changes


def test_model_replies_are_checked_result_by_result(spark):
    ok, reply = "local-7b", lambda *results: json.dumps({"results": results})
    calls = [
        (1, ok, 200, reply(_result(), _result(manifest_path="b", suggested_version=None, extra=1))),
        (2, ok, 200, reply(_result(), _result(manifest_path=5))),
        (3, ok, 200, reply(_result(priority="urgent"))),
        (4, ok, 200, reply(_result()) + " hope this helps"),
        (5, "gpt", 200, reply(_result())), (6, ok, None, None), (7, ok, 200, " \n"), (8, ok, 200, reply()), (9, ok, 200, "[]"),
        (10, ok, 200, reply(_result(suggested_version=3))),
    ]
    got = enrich.reply_results(spark.createDataFrame(calls, "call_id long, model string, http_status int, reply string"))
    assert sorted((r["call_id"], r["result_no"], r["manifest_path"], r["error"]) for r in got.collect()) == [
        (1, 1, "x", None), (1, 2, "b", None), (2, 0, None, "schema_mismatch"), (3, 0, None, "schema_mismatch"), (4, 0, None, "invalid_json"),
        (5, 0, None, "model_not_approved"), (6, 0, None, "request_failed"), (7, 0, None, "empty_reply"), (8, 0, None, None),
        (9, 0, None, "schema_mismatch"), (10, 0, None, "schema_mismatch"),
    ]


def test_recorded_replies(spark, sf001):
    rows = advisory.review_replies(spark, sf001)
    assert rows.select("call_id").distinct().count() == read_table(spark, sf001, "advisory_calls").count()


def test_only_decimal_cells_are_numbers(spark):
    body = "Date,1 Mo,2 Mo,3 Mo,4 Mo\n01/05/2026,NaN,Infinity, 1.5 ,2d\n"
    df = spark.createDataFrame([(1, "c", T, body)], "payload_id long, target string, fetched_at timestamp, body string")
    row = rates.yield_csv_rows(df).first()
    assert [row[c] for c in rates.TENOR_COLUMNS[:4]] == [None, None, 1.5, None]

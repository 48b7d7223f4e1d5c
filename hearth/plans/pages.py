"""Page-watch jobs over ``watch_targets``, ``page_fetches``, ``page_reviews`` and ``deliveries``.

The HTML stage is the costly one, so jobs that need page content extract it
once per run, store it in the run folder and read it back for every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import pages
from hearth.operators.messages_render import page_alert_message, page_reminder_message
from hearth.plans.common import Run, as_of_ts
from hearth.sinks.current import CurrentTable
from hearth.sources.tables import read_table

FETCH_COLUMNS = ["fetch_id", "page_key", "requested_at", "http_status", "final_url", "etag", "last_modified", "html", "error"]


def _targets(spark: SparkSession, base: str) -> DataFrame:
    return pages.normalize_targets(read_table(spark, base, "watch_targets"))


def _fetches(spark: SparkSession, base: str, with_html: bool = False) -> DataFrame:
    cols = FETCH_COLUMNS if with_html else [c for c in FETCH_COLUMNS if c != "html"]
    return read_table(spark, base, "page_fetches", cols)


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_reviews")


class Crawl:
    """Content, pattern hits and hashes of every fetched body, computed once per run."""

    def __init__(self, spark: SparkSession, base: str, run: Run):
        self.targets = run.publish(_targets(spark, base), "watch_rules")
        self.content = run.publish(pages.extract_content(_fetches(spark, base, True), self.targets), "content")
        self.hits = pages.pattern_hits(self.content, self.targets)
        self.hashes = run.publish(pages.content_hash(self.content, self.hits), "content_hashes")


def watch_target_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Rules with defaults and reasons; invalid rules are quarantined."""
    run = Run(spark, "watch_target_normalize")
    rules = run.publish(_targets(spark, base), "watch_rules")
    run.quarantine(rules.filter(~F.col("valid")))
    return rules.select(*pages.TARGET_COLUMNS)


def page_content_extract(spark: SparkSession, base: str) -> DataFrame:
    content = pages.extract_content(_fetches(spark, base, True), _targets(spark, base))
    return content.select("fetch_id", "page_key", "final_url", "selector_hits", "button_texts", "excerpt")


def page_pattern_hits(spark: SparkSession, base: str) -> DataFrame:
    targets = _targets(spark, base)
    return pages.pattern_hits(pages.extract_content(_fetches(spark, base, True), targets), targets)


def page_content_hash(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "page_content_hash")
    return Crawl(spark, base, run).hashes


def _decisions(spark: SparkSession, base: str, run: Run) -> tuple[Crawl, DataFrame]:
    crawl = Crawl(spark, base, run)
    decided = run.publish(pages.change_decisions(_fetches(spark, base), crawl.targets, crawl.hashes, _reviews(spark, base)), "decisions")
    return crawl, decided


def page_change_detect(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "page_change_detect")
    return _decisions(spark, base, run)[1].select("fetch_id", "page_key", "requested_at", "decision", "queued")


def page_check_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current check row per page, written as a new version of the page state table."""
    run = Run(spark, "page_check_upsert")
    _, decided = _decisions(spark, base, run)
    return run.publish(pages.check_state(decided, _fetches(spark, base), _reviews(spark, base)), "page_state")


QUEUE_COLUMNS = ["fetch_id", "page_key", "request_id", "created", "request_reason", "priority", "max_attempts"]


def _queue(spark: SparkSession, base: str, run: Run) -> tuple[DataFrame, DataFrame]:
    crawl, decided = _decisions(spark, base, run)
    queue = run.publish(pages.review_queue(decided, _reviews(spark, base)), "queue")
    queue.filter("created").select(
        "request_id", "page_key", "request_reason", "priority", "max_attempts", "requested_at",
        F.lit("pending").alias("status"), F.lit(0).alias("attempts"),
    ).write.mode("append").parquet(f"{run.path}/review_backlog")
    return decided, queue


def page_review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Queued crawls with their review request; created requests are appended to the backlog."""
    run = Run(spark, "page_review_queue")
    return _queue(spark, base, run)[1].select(*QUEUE_COLUMNS)


def review_backlog_topk(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "review_backlog_topk")
    return pages.backlog_topk(_queue(spark, base, run)[1], as_of_ts())


def page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The whole crawl intake: rules, extraction, change detection, page state, backlog and a run record."""
    run = Run(spark, "page_ingest")
    decided, queue = _queue(spark, base, run)
    rules = spark.read.parquet(f"{run.path}/watch_rules")
    run.quarantine(rules.filter(~F.col("valid")))
    pages.check_state(decided, _fetches(spark, base), _reviews(spark, base)).write.parquet(f"{run.path}/page_state")
    result = decided.join(queue.select("fetch_id", "request_id", "created"), "fetch_id", "left").select(
        "fetch_id", "page_key", "decision", "queued", "request_id", "created"
    )
    out = run.publish(result, "outcomes")
    outcome = F.when(F.col("decision") == "skipped_disabled", F.lit("skipped_disabled")).when(
        F.col("decision") == "fetch_failed", F.lit("failed")
    ).when(F.col("queued"), F.lit("queued")).otherwise(F.lit("unchanged"))
    out.select(F.lit(run.path.rsplit("/", 1)[-1]).alias("run_id"), "page_key", "fetch_id", outcome.alias("result")).write.parquet(
        f"{run.path}/run_record"
    )
    return out


def review_record_check(spark: SparkSession, base: str) -> DataFrame:
    """Verdict rows with their rule breaks; invalid ones are quarantined with reasons."""
    run = Run(spark, "review_record_check")
    checked = run.publish(pages.review_checks(_reviews(spark, base), _fetches(spark, base)), "checked")
    run.quarantine(checked.filter(~F.col("valid")))
    return checked.select("review_id", "page_key", "fetch_id", "valid", "reasons")


def _decided_reviews(spark: SparkSession, base: str) -> DataFrame:
    return pages.review_decisions(pages.review_checks(_reviews(spark, base), _fetches(spark, base)))


def page_review_decide(spark: SparkSession, base: str) -> DataFrame:
    """Alert and event type per verdict; alert rows queue one page alert each (alerted only once delivered)."""
    run = Run(spark, "page_review_decide")
    decided = run.publish(_decided_reviews(spark, base), "decisions")
    alerts = decided.filter("alert")
    run.notify(alerts.select("*", page_alert_message(alerts).alias("text")), "page", "page_key", "alert", ["review_id"])
    return decided.select("review_id", "page_key", "fetch_id", "alert", "event_type", "page_status")


def page_state_timeline(spark: SparkSession, base: str) -> DataFrame:
    return pages.state_timeline(_decided_reviews(spark, base)).drop("fetch_id")


def page_review_apply(spark: SparkSession, base: str) -> DataFrame:
    """Current page status from verdicts; events appended, pending fields cleared, reviewed content saved."""
    run = Run(spark, "page_review_apply")
    timeline = run.publish(pages.state_timeline(_decided_reviews(spark, base)), "page_events")
    applied = run.publish(pages.apply_verdicts(timeline, _fetches(spark, base)), "page_status")
    applied.select(
        "page_key", "reviewed_fetch_id", F.lit(None).cast("long").alias("pending_fetch_id"),
        F.lit(None).cast("string").alias("pending_content_hash"),
    ).write.parquet(f"{run.path}/reviewed_content")
    return applied


def _reminder_inputs(spark: SparkSession, base: str):
    timeline = pages.state_timeline(_decided_reviews(spark, base))
    applied = pages.apply_verdicts(timeline, _fetches(spark, base))
    deliveries = read_table(spark, base, "deliveries")
    return applied, timeline, deliveries


def page_reminder_ack(spark: SparkSession, base: str) -> DataFrame:
    applied, timeline, deliveries = _reminder_inputs(spark, base)
    return pages.reminder_state(applied, timeline, deliveries)


def page_watch_current(spark: SparkSession, base: str) -> DataFrame:
    """The current state of every watched page. Of the stored table, only buckets with a page that changed are written anew."""
    run = Run(spark, "page_watch_current")
    _, decided = _decisions(spark, base, run)
    checks = pages.check_state(decided, _fetches(spark, base), _reviews(spark, base))
    timeline = run.publish(pages.state_timeline(_decided_reviews(spark, base)), "page_events")
    applied = run.publish(pages.apply_verdicts(timeline, _fetches(spark, base)), "page_status")
    reminders = pages.reminder_state(applied, timeline, read_table(spark, base, "deliveries"))
    state = run.publish(pages.watch_state(checks, applied, reminders, _reviews(spark, base)))
    stored = CurrentTable(spark, "watched_pages", "page_key", base)
    before = stored.read(state.schema)
    gone = before.join(state, "page_key", "left_anti")
    stored.update(changed := state.exceptAll(before), changed.select("page_key").union(gone.select("page_key")))
    return state


def page_reminders_due(spark: SparkSession, base: str) -> DataFrame:
    """Reminder decisions at the fixed time; one rendered reminder per due page goes to the outbox."""
    run = Run(spark, "page_reminders_due")
    applied, timeline, deliveries = _reminder_inputs(spark, base)
    state = pages.reminder_state(applied, timeline, deliveries)
    due = run.publish(pages.reminders_due(applied, _targets(spark, base), state, as_of_ts()), "decisions")
    rows = due.filter("due")
    run.notify(rows.select("*", page_reminder_message(rows).alias("text")), "page", "page_key", "desired_reminder", ["page_key", "reminder_count"])
    return due


VERDICT_CHECKS_SQL = r"""
r AS (SELECT DISTINCT * FROM page_reviews),
v AS (SELECT review_id, count(*) AS n FROM r GROUP BY review_id),
k AS (SELECT DISTINCT fetch_id, page_key FROM page_fetches),
c AS (
  SELECT r.*, list_filter([
      CASE WHEN result_page_status IS NULL OR lower(trim(result_page_status)) NOT IN ('desired', 'undesired', 'unknown') THEN 'status_not_allowed' END,
      CASE WHEN confidence IS NULL OR confidence NOT IN ('high', 'medium', 'low') THEN 'confidence_not_allowed' END,
      CASE WHEN recommended_action IS NULL OR recommended_action NOT IN ('alert', 'monitor', 'no_action') THEN 'action_not_allowed' END,
      CASE WHEN desired_state_found IS NULL THEN 'null_verdict' END,
      CASE WHEN v.n > 1 THEN 'duplicate_review_id' END,
      CASE WHEN k.fetch_id IS NULL THEN 'unknown_fetch' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM r JOIN v USING (review_id) LEFT JOIN k ON k.fetch_id = r.fetch_id AND k.page_key = r.page_key
)"""

# Reference SQL (DuckDB): verdict rows with the rules they break.
REVIEW_CHECKS_SQL = r"""
WITH""" + VERDICT_CHECKS_SQL + r"""
SELECT review_id, page_key, fetch_id, len(reasons) = 0 AS valid, reasons FROM c
"""

# Reference SQL (DuckDB): alert flag, event type and page status per usable verdict.
REVIEW_DECISIONS_SQL = r"""
WITH""" + VERDICT_CHECKS_SQL + r"""
SELECT review_id, page_key, fetch_id,
  coalesce(desired_state_found, false) OR coalesce(recommended_action = 'alert', false) AS alert,
  coalesce(result_event_type, 'alert') AS event_type,
  CASE WHEN lower(trim(result_page_status)) IN ('desired', 'undesired', 'unknown') THEN lower(trim(result_page_status)) END AS page_status
FROM c WHERE NOT list_contains(reasons, 'duplicate_review_id')
"""

_TIMELINE_SQL = r""",
d AS (
  SELECT review_id, page_key, fetch_id, reviewed_at, lower(trim(result_page_status)) AS s
  FROM c WHERE NOT list_contains(reasons, 'duplicate_review_id') AND lower(trim(result_page_status)) IN ('desired', 'undesired', 'unknown')
),
l AS (SELECT *, lag(s) OVER (PARTITION BY page_key ORDER BY reviewed_at, review_id) AS previous_status FROM d),
g AS (
  SELECT *, sum(CASE WHEN previous_status IS NULL OR previous_status <> s THEN 1 ELSE 0 END)
    OVER (PARTITION BY page_key ORDER BY reviewed_at, review_id ROWS UNBOUNDED PRECEDING) AS run
  FROM l
),
tl AS (SELECT *, min(reviewed_at) OVER (PARTITION BY page_key, run) AS state_changed_at FROM g)"""

# Reference SQL (DuckDB): page state right after each verdict with a page status.
STATE_TIMELINE_SQL = r"""
WITH""" + VERDICT_CHECKS_SQL + _TIMELINE_SQL + r"""
SELECT review_id, page_key, reviewed_at, previous_status, s AS current_status, state_changed_at,
  CASE WHEN s = 'desired' THEN state_changed_at END AS desired_since,
  CASE WHEN s = 'undesired' THEN state_changed_at END AS undesired_since
FROM tl
"""

# Reference SQL (DuckDB): each page's current state from its verdicts.
VERDICTS_APPLIED_SQL = r"""
WITH""" + VERDICT_CHECKS_SQL + _TIMELINE_SQL + r""",
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM tl) WHERE rn = 1),
seen AS (SELECT page_key, min(requested_at) AS first_seen_at FROM page_fetches GROUP BY page_key)
SELECT page_key, s AS current_status, fetch_id AS reviewed_fetch_id, reviewed_at AS last_reviewed_at, first_seen_at, state_changed_at,
  CASE WHEN s = 'desired' THEN state_changed_at END AS desired_since,
  CASE WHEN s = 'undesired' THEN state_changed_at END AS undesired_since
FROM last LEFT JOIN seen USING (page_key)
"""

_RULES_SQL = r""",
tg AS (SELECT DISTINCT * FROM watch_targets),
variants AS (SELECT page_key, count(*) AS n FROM tg GROUP BY page_key),
rule AS (
  SELECT * FROM (
    SELECT tg.page_key, coalesce(enabled, true) AS enabled, coalesce(reminder_interval_minutes, 60) AS interval_minutes,
      coalesce(max_reminders, 0) AS max_reminders,
      regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]') AND lower(split_part(url, '://', 1)) IN ('http', 'https')
        AND coalesce(reminder_interval_minutes, 60) >= 1 AND coalesce(max_reminders, 0) >= 0 AND v.n = 1 AS valid,
      row_number() OVER (PARTITION BY tg.page_key ORDER BY url) AS k
    FROM tg JOIN variants v USING (page_key)
  ) WHERE k = 1 AND valid AND enabled
)"""

_REMINDER_STATE_SQL = r""",
applied AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY reviewed_at DESC, review_id DESC) AS k FROM tl) WHERE k = 1),
reset AS (SELECT page_key, max(CASE WHEN s = 'undesired' THEN state_changed_at END) AS reset_at FROM tl GROUP BY page_key),
sent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, delivery_id) AS k FROM deliveries
    WHERE subject_kind = 'page' AND message_type = 'desired_reminder' AND http_status = 200 AND response_body = 'ok'
  ) WHERE k = 1
),
rstate AS (
  SELECT a.page_key, max(d.attempted_at) AS last_reminder_sent_at,
    CASE WHEN max(d.attempted_at) IS NOT NULL THEN 'desired_reminder' END AS last_message_type,
    count(d.attempted_at)::INTEGER AS reminder_count
  FROM applied a LEFT JOIN reset r USING (page_key)
  LEFT JOIN sent d ON d.subject_key = a.page_key AND (r.reset_at IS NULL OR d.attempted_at > r.reset_at)
  GROUP BY a.page_key
)"""

# Reference SQL (DuckDB): desired-state reminders delivered since each page last became undesired.
REMINDER_STATE_SQL = "WITH" + VERDICT_CHECKS_SQL + _TIMELINE_SQL + _REMINDER_STATE_SQL + r"""
SELECT page_key, last_reminder_sent_at, last_message_type, reminder_count FROM rstate
"""

# Reference SQL (DuckDB): reminder decisions at 2026-04-01 for pages in the desired state.
REMINDERS_DUE_SQL = "WITH" + VERDICT_CHECKS_SQL + _TIMELINE_SQL + _REMINDER_STATE_SQL + _RULES_SQL + r""",
due_rows AS (
  SELECT a.page_key, st.reminder_count, st.last_reminder_sent_at, rule.interval_minutes, rule.max_reminders,
    CASE WHEN rule.page_key IS NULL THEN 'no_rule'
         WHEN rule.max_reminders > 0 AND st.reminder_count >= rule.max_reminders THEN 'cap_reached'
         WHEN st.last_reminder_sent_at IS NULL THEN 'first_reminder'
         WHEN epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(st.last_reminder_sent_at) >= rule.interval_minutes::BIGINT * 60000000
           THEN 'reminder_interval_elapsed'
         ELSE 'reminder_not_due' END AS decision
  FROM applied a LEFT JOIN rstate st USING (page_key) LEFT JOIN rule USING (page_key) WHERE a.s = 'desired'
)
SELECT page_key, decision, decision IN ('first_reminder', 'reminder_interval_elapsed') AS due, coalesce(reminder_count, 0)::INTEGER AS reminder_count FROM due_rows
"""

# Reference SQL (DuckDB): one normalised rule per page key with its reasons.
WATCH_RULES_SQL = r"""
WITH tg AS (SELECT DISTINCT * FROM watch_targets),
v AS (SELECT page_key, count(*) AS n FROM tg GROUP BY page_key),
pick AS (
  SELECT * FROM (
    SELECT tg.*, v.n, row_number() OVER (PARTITION BY tg.page_key ORDER BY url NULLS FIRST, enabled NULLS FIRST,
      css_selectors NULLS FIRST, include_text_patterns NULLS FIRST, reminder_interval_minutes NULLS FIRST,
      max_reminders NULLS FIRST, desired_state_description NULLS FIRST, undesired_state_description NULLS FIRST) AS k
    FROM tg JOIN v USING (page_key)
  ) WHERE k = 1
),
r AS (
  SELECT page_key, url, coalesce(enabled, true) AS enabled, coalesce(css_selectors, []::VARCHAR[]) AS css_selectors,
    coalesce(include_text_patterns, []::VARCHAR[]) AS include_text_patterns,
    coalesce(reminder_interval_minutes, 60)::INTEGER AS reminder_interval_minutes, coalesce(max_reminders, 0)::INTEGER AS max_reminders,
    list_filter([
      CASE WHEN NOT (regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]') AND lower(split_part(url, '://', 1)) IN ('http', 'https')) THEN 'bad_url' END,
      CASE WHEN coalesce(reminder_interval_minutes, 60) < 1 THEN 'bad_interval' END,
      CASE WHEN coalesce(max_reminders, 0) < 0 THEN 'bad_cap' END,
      CASE WHEN n > 1 THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM pick
)
SELECT page_key, url, enabled, css_selectors, include_text_patterns, reminder_interval_minutes, max_reminders, len(reasons) = 0 AS valid, reasons FROM r
"""

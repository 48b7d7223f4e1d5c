"""Security-advisory jobs over ``advisory_alerts``, ``advisory_syncs``, ``advisory_reviews``
and ``deliveries``."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hearth.operators import advisory, enrich
from hearth.operators.messages_render import advisory_messages
from hearth.plans.common import Run, as_of_ts
from hearth.sinks.current import CurrentTable
from hearth.sinks.growing import append_new
from hearth.sinks.versions import table_path
from hearth.sources.tables import read_table

ALERT_STATE = (
    "alert_id string, repo string, alert_number int, source_state string, package_name string, ecosystem string, manifest_path string, "
    "scope string, relationship string, severity string, summary string, cve_id string, ghsa_id string, vulnerable_version_range string, "
    "first_patched_version string, review_group_key string, source_fingerprint string, status string, needs_review boolean, "
    "review_reason string, first_seen_at timestamp, last_seen_open_at timestamp, last_state_change_at timestamp, "
    "last_synced_at timestamp, resolved_at timestamp"
)
ALERT_COLUMNS = ["sync_id", "repo", "number", "state", "manifest", "dependency", "security_advisory", "security_vulnerability"]


def _alerts(spark: SparkSession, base: str) -> DataFrame:
    # only the nested fields in use are read; the long descriptions are pruned at the scan
    return read_table(spark, base, "advisory_alerts", ALERT_COLUMNS)


def _syncs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "advisory_syncs")


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "advisory_reviews")


def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "deliveries")


def _replay(spark: SparkSession, base: str):
    normalized = advisory.normalize(_alerts(spark, base))
    synced = advisory.ordered_syncs(_syncs(spark, base))
    seen = advisory.sightings(advisory.fingerprint(normalized), synced)
    return normalized, synced, seen


def _lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return advisory.lifecycle(_replay(spark, base)[2])


def alert_normalize(spark: SparkSession, base: str) -> DataFrame:
    return advisory.normalize(_alerts(spark, base)).select(*advisory.NORMALIZED_COLUMNS)


def alert_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    return advisory.fingerprint(advisory.normalize(_alerts(spark, base))).select("sync_id", "alert_id", "source_fingerprint")


def state_sync(spark: SparkSession, base: str) -> DataFrame:
    """Replay all syncs into the lifecycle table, written under a new version folder.

    Only complete syncs close alerts, so a sync that read a partial list never
    closes alerts it did not see.
    """
    run = Run(spark, "advisory_state_sync")
    life = run.publish(_lifecycle(spark, base), "alert_lifecycle")
    return life.select(*advisory.LIFECYCLE_COLUMNS)


def sync_new(spark: SparkSession, base: str, first: datetime, end: datetime, name: str = "security_alerts") -> DataFrame:
    """One run: apply the syncs started from ``first`` until ``end`` to the stored alerts, each sync once ever.

    Only their snapshots are read, and only alerts of their repositories are written. Returns what each day brought.
    """
    run = Run(spark, name)
    applied = table_path(spark, f"{name}_syncs", base)
    syncs = _syncs(spark, base).filter((F.col("started_at") >= F.lit(first)) & (F.col("started_at") < F.lit(end)))
    try:
        syncs = syncs.join(spark.read.parquet(applied).select("sync_id"), "sync_id", "left_anti")
    except AnalysisException:  # the first run
        pass
    synced = run.publish(advisory.ordered_syncs(syncs), "syncs")
    last = syncs.agg(F.max("finished_at")).first()[0] or end
    # a snapshot is fetched while its sync runs
    alerts = read_table(spark, base, "advisory_alerts", [*ALERT_COLUMNS, "fetched_at"]).filter(F.col("fetched_at").between(F.lit(first), F.lit(last)))
    stored = CurrentTable(spark, name, "repo", base)
    state = stored.read(ALERT_STATE).join(synced.select("repo").distinct(), "repo", "left_semi")
    seen = run.publish(advisory.sightings(advisory.fingerprint(advisory.normalize(alerts)), synced, state), "sightings")
    stored.update(advisory.lifecycle(seen).select(*[c.split()[0] for c in ALERT_STATE.split(", ")]))
    append_new(synced.select("sync_id"), applied, ["sync_id"])
    return run.publish(advisory.daily_changes(seen, synced), "days")


def daily_sync(spark: SparkSession, base: str) -> DataFrame:
    """What did each day's syncs open, change and close in each repository, and how many alerts were open then?

    However the syncs are split into runs, they leave the same table. Catching up on
    history takes a month at a time, into a table of its own.
    """
    name = f"security_alerts_{uuid.uuid4().hex}"
    months = _syncs(spark, base).select(F.trunc("started_at", "month").alias("m")).distinct().orderBy("m").collect()
    midnight = lambda day: datetime(day.year, day.month, 1, tzinfo=UTC)
    days = [sync_new(spark, base, midnight(m), midnight(m + timedelta(days=31)), name) for (m,) in months]
    so_far = Window.partitionBy("repo").orderBy("day")
    return reduce(DataFrame.union, days).withColumn("open_alerts", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def sync_summary(spark: SparkSession, base: str) -> DataFrame:
    normalized, synced, seen = _replay(spark, base)
    return advisory.sync_summary(seen, synced, normalized)


def unfixed_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Not-fixed alert counts per repository; one message per repository with open findings."""
    run = Run(spark, "unfixed_alert_counts")
    counts = run.publish(advisory.unfixed_counts(read_table(spark, base, "advisory_alerts", ["sync_id", "number", "state"]), _syncs(spark, base)))
    run.notify(counts.filter("alert"), "advisory", "repo", "unfixed_alerts", ["repo", "sync_id"])
    return counts


def review_groups(spark: SparkSession, base: str) -> DataFrame:
    return advisory.review_groups(_lifecycle(spark, base))


def review_requests(spark: SparkSession, base: str) -> DataFrame:
    return advisory.review_requests(advisory.review_groups(_lifecycle(spark, base)))


def latest_assessment(spark: SparkSession, base: str) -> DataFrame:
    return advisory.latest_assessment(_lifecycle(spark, base), _reviews(spark, base))


def notification_ack(spark: SparkSession, base: str) -> DataFrame:
    return advisory.notification_state(_lifecycle(spark, base), _deliveries(spark, base))


def due_messages(spark: SparkSession, base: str, run: Run) -> DataFrame:
    """The message of every alert due one at the fixed time; the lifecycle is replayed once and stored."""
    life = run.publish(_lifecycle(spark, base), "alert_lifecycle")
    reviews = _reviews(spark, base)
    assessed = advisory.latest_assessment(life, reviews)
    due = advisory.notifications_due(life, assessed, advisory.notification_state(life, _deliveries(spark, base)), as_of_ts())
    return run.publish(advisory_messages(due, life, assessed, reviews), "messages")


def message_compose(spark: SparkSession, base: str) -> DataFrame:
    """What every due advisory notification says; each message is stored in the outbox once."""
    run = Run(spark, "advisory_notifications_due")
    rows = due_messages(spark, base, run)
    run.notify(rows, "advisory", "alert_id", F.col("kind"), ["alert_id", "kind", "reminder_number"])
    return rows.drop("alert_number", "recommendation")


def notifications_due(spark: SparkSession, base: str) -> DataFrame:
    """Alerts due a message at the fixed time; one rendered message each goes to the outbox."""
    run = Run(spark, "advisory_notifications_due")
    life = run.publish(_lifecycle(spark, base), "alert_lifecycle")
    reviews = _reviews(spark, base)
    assessed = advisory.latest_assessment(life, reviews)
    state = advisory.notification_state(life, _deliveries(spark, base))
    due = run.publish(advisory.notifications_due(life, assessed, state, as_of_ts()), "due")
    messages = advisory_messages(due, life, assessed, reviews)
    run.notify(messages, "advisory", "alert_id", F.col("kind"), ["alert_id", "kind", "reminder_number"])
    return due


def review_apply(spark: SparkSession, base: str) -> DataFrame:
    """Apply stored reviews: history appended, lifecycle written under a new version."""
    run = Run(spark, "advisory_review_apply")
    life = _lifecycle(spark, base)
    reviews = _reviews(spark, base)
    applied = run.publish(advisory.apply_reviews(life, reviews), "alert_lifecycle")
    reviews.join(life.select("alert_id"), "alert_id", "left_semi").write.mode("append").parquet(f"{run.path}/review_history")
    return applied


def review_replies(spark: SparkSession, base: str) -> DataFrame:
    """What models answered about advisory groups, one row per manifest path; failed replies are quarantined."""
    run = Run(spark, "advisory_review_replies")
    calls = read_table(spark, base, "advisory_calls")
    rows = run.publish(enrich.reply_results(calls))
    failed = rows.filter(F.col("error").isNotNull()).select("call_id", "error")
    run.quarantine(calls.join(failed, "call_id"))
    return rows


def outbox_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Settle every outbox message from its delivery attempts."""
    run = Run(spark, "alert_outbox_delivery")
    return run.publish(advisory.outbox_settlement(_deliveries(spark, base)), "outbox_state")


# Reference SQL (DuckDB): per message, attempts, delivery and the effective last status.
OUTBOX_SETTLEMENT_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN http_status IS NULL THEN NULL
                 WHEN http_status = 200 AND response_body = 'ok' THEN 200
                 WHEN http_status = 200 THEN 400 ELSE http_status END AS eff
  FROM deliveries
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempted_at DESC, delivery_id DESC) AS rn FROM d) WHERE rn = 1
),
agg AS (
  SELECT message_id, count(http_status) AS attempts, coalesce(bool_or(eff = 200), false) AS delivered,
    min(attempted_at) FILTER (WHERE eff = 200) AS first_delivered_at
  FROM d GROUP BY message_id
)
SELECT a.message_id, l.subject_kind, l.subject_key, l.message_type, a.attempts, a.delivered, a.first_delivered_at, l.eff::INTEGER AS last_status
FROM agg a JOIN last l USING (message_id)
"""

# Reference SQL (DuckDB): not-fixed alerts in each repository's latest complete sync.
UNFIXED_COUNTS_SQL = r"""
WITH latest AS (
  SELECT repo, sync_id FROM (
    SELECT *, row_number() OVER (PARTITION BY repo ORDER BY started_at DESC, sync_id DESC) AS rn FROM advisory_syncs WHERE complete
  ) WHERE rn = 1
),
counts AS (
  SELECT l.repo, l.sync_id, count(DISTINCT a.number) FILTER (WHERE a.number IS NOT NULL AND a.state IS DISTINCT FROM 'fixed') AS unfixed
  FROM latest l LEFT JOIN advisory_alerts a ON a.sync_id = l.sync_id GROUP BY l.repo, l.sync_id
)
SELECT repo, sync_id, unfixed, unfixed > 0 AS alert FROM counts
"""

# Reference SQL (DuckDB): flat alert records with ids and review group keys.
ALERT_NORMALIZE_SQL = r"""
WITH a AS (SELECT DISTINCT ON (sync_id, repo, number) * FROM advisory_alerts),
f AS (
  SELECT sync_id, repo || '#' || number::VARCHAR AS alert_id, repo, number AS alert_number,
    CASE WHEN state IS NULL OR state = '' THEN 'open' ELSE state END AS source_state,
    struct_extract(struct_extract(security_vulnerability, 'package'), 'name') AS package_name,
    struct_extract(struct_extract(security_vulnerability, 'package'), 'ecosystem') AS ecosystem,
    CASE WHEN manifest IS NULL OR manifest = '' THEN struct_extract(dependency, 'manifest_path') ELSE manifest END AS manifest_path,
    struct_extract(dependency, 'scope') AS scope,
    struct_extract(dependency, 'relationship') AS relationship,
    struct_extract(security_advisory, 'severity') AS severity,
    struct_extract(security_advisory, 'summary') AS summary,
    struct_extract(security_advisory, 'cve_id') AS cve_id,
    struct_extract(security_advisory, 'ghsa_id') AS ghsa_id,
    struct_extract(security_vulnerability, 'vulnerable_version_range') AS vulnerable_version_range,
    struct_extract(struct_extract(security_vulnerability, 'first_patched_version'), 'identifier') AS first_patched_version
  FROM a
)
SELECT *, coalesce(repo, '') || '::' || coalesce(ecosystem, '') || '::' || coalesce(package_name, '') || '::' || coalesce(manifest_path, '') AS review_group_key
FROM f
"""

# Reference SQL (DuckDB): newest review of each tracked alert with defaults.
LATEST_ASSESSMENT_SQL = r"""
WITH tracked AS (
  SELECT DISTINCT a.repo || '#' || a.number::VARCHAR AS alert_id
  FROM advisory_alerts a JOIN advisory_syncs s ON a.sync_id = s.sync_id WHERE s.http_status IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM advisory_reviews)
SELECT alert_id, review_id, reviewed_at, recommendation,
  coalesce(CASE WHEN json_valid(assessment) THEN json_extract_string(assessment, '$.severity') END, priority) AS severity,
  coalesce(breaking_change_risk, 'low') AS breaking_change_risk,
  coalesce(risk_summary, '') AS risk_summary,
  suggested_version
FROM r JOIN tracked USING (alert_id) WHERE rn = 1
"""

# Reference SQL (DuckDB): successful advisory deliveries folded into notification state per tracked alert.
NOTIFICATION_STATE_SQL = r"""
WITH tracked AS (
  SELECT DISTINCT a.repo || '#' || a.number::VARCHAR AS alert_id
  FROM advisory_alerts a JOIN advisory_syncs s ON a.sync_id = s.sync_id WHERE s.http_status IS NOT NULL
),
ok AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, delivery_id) AS rn FROM deliveries
    WHERE subject_kind = 'advisory' AND http_status = 200 AND response_body = 'ok' AND message_type IN ('new', 'reminder')
  ) WHERE rn = 1
),
last_new AS (
  SELECT subject_key, attempted_at AS notified_at, delivery_id AS new_id FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_key ORDER BY attempted_at DESC, delivery_id DESC) AS newest FROM ok WHERE message_type = 'new'
  ) WHERE newest = 1
),
agg AS (
  SELECT o.subject_key AS alert_id, any_value(n.notified_at) AS notified_at, max(o.attempted_at) AS last_message_at,
    count(*) FILTER (WHERE o.message_type = 'reminder' AND (n.notified_at IS NULL OR (o.attempted_at, o.delivery_id) > (n.notified_at, n.new_id))) AS reminder_count
  FROM ok o LEFT JOIN last_new n ON n.subject_key = o.subject_key GROUP BY o.subject_key
)
SELECT t.alert_id, a.notified_at, a.last_message_at, coalesce(a.reminder_count, 0)::INTEGER AS reminder_count
FROM tracked t LEFT JOIN agg a USING (alert_id)
"""

# The lifecycle replay in DuckDB: sightings of each alert across its repository's syncs,
# comparing the twelve review fields directly (equal fields give equal fingerprints).
_LIFECYCLE_SQL = r"""
n AS (""" + ALERT_NORMALIZE_SQL + r"""),
s AS (
  SELECT sync_id, repo, started_at, complete,
    row_number() OVER (PARTITION BY repo ORDER BY started_at, sync_id) AS rk
  FROM advisory_syncs WHERE http_status IS NOT NULL
),
sn AS (
  SELECT *, min(CASE WHEN complete THEN rk END) OVER (PARTITION BY repo ORDER BY rk ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_rk
  FROM s
),
sx AS (SELECT a.*, b.sync_id AS next_sync_id, b.started_at AS next_at FROM sn a LEFT JOIN sn b ON b.repo = a.repo AND b.rk = a.next_rk),
seen AS (
  SELECT n.*, sx.started_at AS t, sx.rk, sx.next_rk, sx.next_sync_id, sx.next_at,
    struct_pack(n.source_state, n.package_name, n.ecosystem, n.manifest_path, n.scope, n.relationship, n.severity, n.summary,
                n.cve_id, n.ghsa_id, n.vulnerable_version_range, n.first_patched_version) AS f
  FROM n JOIN sx ON sx.sync_id = n.sync_id
),
w AS (
  SELECT *, lag(rk) OVER a AS prev_rk, lag(f) OVER a AS prev_f, lag(next_rk) OVER a AS prev_next_rk, lead(rk) OVER a AS next_seen_rk,
    min(t) OVER (PARTITION BY alert_id) AS first_seen_at
  FROM seen WINDOW a AS (PARTITION BY alert_id ORDER BY rk)
),
r AS (
  SELECT *, CASE WHEN prev_rk IS NULL THEN 'new_alert'
                 WHEN f IS DISTINCT FROM prev_f THEN 'alert_changed'
                 WHEN prev_next_rk < rk THEN 'reopened_or_seen_open_again' END AS reason,
    next_rk IS NOT NULL AND (next_seen_rk IS NULL OR next_rk < next_seen_rk) AS closes
  FROM w
),
changes AS (
  SELECT alert_id, reason, t AS changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY rk DESC) AS k FROM r WHERE reason IS NOT NULL
  ) WHERE k = 1
),
life AS (
  SELECT l.alert_id, l.sync_id AS last_sync_id, l.repo, l.alert_number, l.package_name, l.ecosystem, l.manifest_path, l.severity, l.review_group_key,
    CASE WHEN l.closes THEN 'closed_pending_reason' ELSE 'open' END AS status,
    true AS needs_review, c.reason AS review_reason, l.first_seen_at, l.t AS last_seen_open_at,
    CASE WHEN l.closes THEN l.next_at ELSE c.changed_at END AS last_state_change_at,
    CASE WHEN l.closes THEN l.next_at ELSE l.t END AS last_synced_at,
    CASE WHEN l.closes THEN l.next_at END AS resolved_at
  FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY rk DESC) AS k FROM r) l
  JOIN changes c USING (alert_id) WHERE l.k = 1
)"""

# Reference SQL (DuckDB): alerts received and closed by each sync that got a response.
SYNC_SUMMARY_SQL = "WITH" + _LIFECYCLE_SQL + r""",
received AS (SELECT sync_id, count(DISTINCT alert_id) AS received FROM n GROUP BY sync_id),
closed AS (SELECT next_sync_id AS sync_id, count(*) AS closed FROM r WHERE closes GROUP BY next_sync_id)
SELECT s.sync_id, s.repo, s.started_at, s.complete, coalesce(received, 0) AS received, coalesce(closed, 0) AS closed
FROM s LEFT JOIN received USING (sync_id) LEFT JOIN closed USING (sync_id)
"""

# Reference SQL (DuckDB): the first 25 review groups of open alerts needing review.
REVIEW_GROUPS_SQL = "WITH" + _LIFECYCLE_SQL + r""",
todo AS (SELECT * FROM life WHERE status = 'open' AND needs_review),
g AS (
  SELECT repo, package_name, ecosystem, min(alert_number) AS min_alert_number, min(severity) AS severity,
    max(CASE lower(trim(severity)) WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END) AS worst_rank,
    count(*) AS alert_count,
    list(alert_id ORDER BY alert_number, alert_id) AS alert_ids,
    list(alert_number ORDER BY alert_number, alert_id) AS alert_numbers,
    list(manifest_path ORDER BY alert_number, alert_id) AS manifest_paths
  FROM todo GROUP BY repo, package_name, ecosystem
)
SELECT repo, package_name, ecosystem, min_alert_number, severity,
  CASE worst_rank WHEN 4 THEN 'critical' WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS worst_severity,
  alert_count, alert_ids, alert_numbers, manifest_paths
FROM g ORDER BY min_alert_number NULLS LAST, repo NULLS LAST, package_name NULLS LAST, ecosystem NULLS LAST LIMIT 25
"""

# Reference SQL (DuckDB): stored reviews applied to the lifecycle table.
REVIEW_APPLY_SQL = "WITH" + _LIFECYCLE_SQL + r""",
fresh AS (
  SELECT * FROM (
    SELECT v.alert_id, v.reviewed_at, v.recommendation,
      row_number() OVER (PARTITION BY v.alert_id ORDER BY v.reviewed_at DESC, v.review_id DESC) AS k
    FROM advisory_reviews v JOIN life l ON l.alert_id = v.alert_id WHERE v.reviewed_at >= l.last_state_change_at
  ) WHERE k = 1
)
SELECT l.alert_id, CASE WHEN f.alert_id IS NOT NULL THEN false ELSE l.needs_review END AS needs_review,
  coalesce(l.review_reason, 'manual_recheck') AS review_reason, f.reviewed_at AS last_researched_at, f.recommendation AS latest_recommendation
FROM life l LEFT JOIN fresh f USING (alert_id)
"""

# Reference SQL (DuckDB): open reviewed alerts due a first message or a reminder at 2026-04-01.
NOTIFICATIONS_DUE_SQL = "WITH" + _LIFECYCLE_SQL + r""",
assessed AS (""" + LATEST_ASSESSMENT_SQL + r"""),
state AS (""" + NOTIFICATION_STATE_SQL + r"""),
d AS (
  SELECT l.alert_id, l.repo, l.alert_number, a.severity, a.recommendation, st.notified_at, st.last_message_at, st.reminder_count,
    CASE WHEN st.notified_at IS NULL THEN 'new'
         WHEN st.last_message_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 24 HOUR THEN 'reminder' END AS kind
  FROM life l JOIN assessed a USING (alert_id) LEFT JOIN state st USING (alert_id) WHERE l.status = 'open'
)
SELECT alert_id, repo, alert_number, kind, (CASE WHEN kind = 'new' THEN 0 ELSE coalesce(reminder_count, 0) + 1 END)::INTEGER AS reminder_number,
  severity, recommendation
FROM d WHERE kind IS NOT NULL
"""


def _json_string_sql(col: str) -> str:
    """DuckDB expression: the column as Python's ``json.dumps`` writes a string (ASCII only)."""
    chars = (
        f"list_aggregate(list_transform(string_split({col}, ''), lambda ch: CASE "
        "WHEN ch = '\"' THEN '\\\"' WHEN ch = '\\' THEN '\\\\' "
        "WHEN ch = chr(10) THEN '\\n' WHEN ch = chr(13) THEN '\\r' WHEN ch = chr(9) THEN '\\t' "
        "WHEN ch = chr(8) THEN '\\b' WHEN ch = chr(12) THEN '\\f' "
        "WHEN unicode(ch) < 32 OR (unicode(ch) >= 127 AND unicode(ch) < 65536) THEN printf('\\u%04x', unicode(ch)) "
        "WHEN unicode(ch) >= 65536 THEN printf('\\u%04x\\u%04x', 55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)) "
        "ELSE ch END), 'string_agg', '')"
    )
    return f"CASE WHEN {col} IS NULL THEN 'null' WHEN {col} = '' THEN '\"\"' ELSE '\"' || {chars} || '\"' END"


_FINGERPRINT_KEYS = sorted([
    "source_state", "package_name", "ecosystem", "manifest_path", "scope", "relationship", "severity", "summary",
    "cve_id", "ghsa_id", "vulnerable_version_range", "first_patched_version",
])

# Reference SQL (DuckDB): SHA-256 of the sorted, compact, ASCII-escaped JSON of the twelve review fields.
FINGERPRINT_SQL = "WITH n AS (" + ALERT_NORMALIZE_SQL + ")\nSELECT sync_id, alert_id, sha256(" + " || ".join(
    [f"'{{\"{k}\":' || {_json_string_sql(k)}" if i == 0 else f"',\"{k}\":' || {_json_string_sql(k)}" for i, k in enumerate(_FINGERPRINT_KEYS)]
) + " || '}') AS source_fingerprint FROM n\n"

# Reference SQL (DuckDB): the final lifecycle row of every alert.
STATE_SYNC_SQL = "WITH" + _LIFECYCLE_SQL + ",\nfp AS (" + FINGERPRINT_SQL + r""")
SELECT life.alert_id, repo, alert_number, status, severity, review_group_key, fp.source_fingerprint, needs_review, review_reason,
  first_seen_at, last_seen_open_at, last_state_change_at, last_synced_at, resolved_at
FROM life JOIN fp ON fp.sync_id = life.last_sync_id AND fp.alert_id = life.alert_id
"""


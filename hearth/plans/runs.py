"""Run-record jobs over the ``run_stages`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import runs
from hearth.sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_stages")


def run_stage_rollup(spark: SparkSession, base: str) -> DataFrame:
    return runs.rollup(_events(spark, base))


def ingestion_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return runs.ingestion_summary(runs.rollup(_events(spark, base)))


def review_run_summary(spark: SparkSession, base: str) -> DataFrame:
    events = _events(spark, base)
    return runs.review_summary(runs.rollup(events), events)


def research_run_summary(spark: SparkSession, base: str) -> DataFrame:
    events = _events(spark, base)
    return runs.research_summary(runs.rollup(events), events)


def reminder_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return runs.reminder_summary(runs.rollup(_events(spark, base)))


_ROLLUP_RESULTS_SQL = r"""
e AS (SELECT DISTINCT ON (event_id) * FROM run_stages),
r AS (
  SELECT run_id, target_key, pipeline, event_at, result FROM (
    SELECT *, metadata['result'] AS result,
      row_number() OVER (PARTITION BY run_id, target_key ORDER BY (metadata['result'] IS NOT NULL) DESC, event_at DESC, event_id DESC) AS rn
    FROM e
  ) WHERE rn = 1
),
t AS (
  SELECT e.run_id, e.target_key, any_value(e.pipeline) AS pipeline, min(e.event_at) AS started_at, max(e.event_at) AS ended_at,
    coalesce(any_value(r.result), 'incomplete') AS result
  FROM e LEFT JOIN r USING (run_id, target_key) GROUP BY e.run_id, e.target_key
)"""

# Reference SQL (DuckDB): crawl-intake run summaries.
INGESTION_SUMMARY_SQL = r"""
WITH""" + _ROLLUP_RESULTS_SQL + r""",
s AS (
  SELECT run_id, count(*) AS targets, count(*) FILTER (WHERE result = 'skipped_disabled') AS skipped,
    count(*) FILTER (WHERE result IN ('queued', 'unchanged')) AS succeeded, min(started_at) AS started_at, max(ended_at) AS ended_at
  FROM t WHERE pipeline = 'page_ingest' GROUP BY run_id
)
SELECT run_id, targets, targets - skipped AS enabled, succeeded, targets - skipped - succeeded AS failed, skipped,
  CASE WHEN targets - skipped - succeeded > 0 THEN 'completed_with_errors' ELSE 'completed' END AS status, started_at, ended_at
FROM s
"""

# Reference SQL (DuckDB): reminder run summaries.
REMINDER_SUMMARY_SQL = r"""
WITH""" + _ROLLUP_RESULTS_SQL + r"""
SELECT run_id,
  count(*) FILTER (WHERE result <> 'no_rule') AS processed,
  count(*) FILTER (WHERE result = 'sent') AS sent,
  count(*) FILTER (WHERE result IN ('skipped', 'not_due', 'no_rule')) AS skipped,
  count(*) FILTER (WHERE result IN ('failed', 'incomplete')) AS failed,
  CASE WHEN count(*) FILTER (WHERE result IN ('failed', 'incomplete')) > 0 THEN 'completed_with_errors' ELSE 'completed' END AS status
FROM t WHERE pipeline = 'page_reminder' GROUP BY run_id
"""

# Reference SQL (DuckDB): advisory review run summaries.
REVIEW_SUMMARY_SQL = r"""
WITH""" + _ROLLUP_RESULTS_SQL + r""",
per_run AS (
  SELECT run_id, count(*) AS groups, count(*) FILTER (WHERE result = 'reviewed') AS reviewed,
    count(*) FILTER (WHERE result = 'failed') AS failed,
    list_sort(list_distinct(list(split_part(target_key, '::', 1)))) AS repositories
  FROM t WHERE pipeline = 'advisory_review' GROUP BY run_id
),
per_event AS (
  SELECT run_id,
    coalesce(sum(try_cast(metadata['alert_count'] AS BIGINT)) FILTER (WHERE stage = 'select'), 0) AS alerts_fetched,
    round(avg(try_cast(metadata['latency_ms'] AS DECIMAL(20, 0))) FILTER (WHERE stage = 'model_call') / 1000, 2)::DOUBLE AS mean_model_seconds
  FROM e WHERE pipeline = 'advisory_review' GROUP BY run_id
)
SELECT run_id, groups, coalesce(alerts_fetched, 0) AS alerts_fetched, reviewed, failed, repositories, mean_model_seconds,
  CASE WHEN failed = 0 THEN 'success' ELSE 'partial' END AS status
FROM per_run LEFT JOIN per_event USING (run_id)
"""

# Reference SQL (DuckDB): page research run summaries.
RESEARCH_SUMMARY_SQL = r"""
WITH""" + _ROLLUP_RESULTS_SQL + r""",
per_run AS (
  SELECT run_id, count(*) AS items, count(*) FILTER (WHERE result = 'alerted') AS alerts,
    count(*) FILTER (WHERE result IN ('failed', 'incomplete')) AS failures
  FROM t WHERE pipeline = 'page_research' GROUP BY run_id
),
per_event AS (
  SELECT run_id, count(*) FILTER (WHERE stage = 'model_call') AS model_calls,
    round(avg(try_cast(metadata['latency_ms'] AS DECIMAL(20, 0))) FILTER (WHERE stage = 'model_call') / 1000, 2)::DOUBLE AS mean_model_seconds,
    coalesce(list(error ORDER BY event_at, event_id) FILTER (WHERE error IS NOT NULL), []) AS errors
  FROM e WHERE pipeline = 'page_research' GROUP BY run_id
)
SELECT run_id, items, coalesce(model_calls, 0) AS model_calls, alerts, failures, mean_model_seconds, coalesce(errors, []) AS errors,
  CASE WHEN failures = items AND items > 0 THEN 'failed' WHEN failures > 0 THEN 'partial' ELSE 'completed' END AS status
FROM per_run LEFT JOIN per_event USING (run_id)
"""

# Reference SQL (DuckDB): one row per target run with its folded stage history.
ROLLUP_SQL = r"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM run_stages),
kv AS (
  SELECT run_id, target_key, event_at, event_id, unnest(map_keys(metadata)) AS k, unnest(map_values(metadata)) AS v FROM e
),
last_kv AS (
  SELECT run_id, target_key, k, v FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, target_key, k ORDER BY event_at DESC, event_id DESC) AS rn FROM kv
  ) WHERE rn = 1
),
merged AS (SELECT run_id, target_key, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS metadata FROM last_kv GROUP BY ALL),
t AS (
  SELECT run_id, target_key, any_value(pipeline) AS pipeline,
    arg_max(stage, (event_at, event_id)) AS last_stage, count(*) AS stage_count,
    coalesce(list(error ORDER BY event_at, event_id) FILTER (WHERE error IS NOT NULL), []) AS errors,
    coalesce(list(warning ORDER BY event_at, event_id) FILTER (WHERE warning IS NOT NULL), []) AS warnings,
    min(event_at) AS started_at, max(event_at) AS ended_at
  FROM e GROUP BY run_id, target_key
)
SELECT t.run_id, t.pipeline, t.target_key, t.last_stage, t.stage_count, coalesce(m.metadata, MAP {}) AS metadata, t.errors, t.warnings,
  t.started_at, t.ended_at, (epoch_us(t.ended_at) - epoch_us(t.started_at)) / 1000000.0 AS duration_seconds,
  coalesce(m.metadata['result'], 'incomplete') AS result
FROM t LEFT JOIN merged m USING (run_id, target_key)
"""

"""UPS fleet monitor jobs over the landed ``ups_dumps`` table.

Each job takes the folder holding the tables. Jobs with outputs write them
under a fresh run folder in the shared checkpoint location and return the
result read back from what was written, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import ups
from hearth.plans.common import Run
from hearth.sinks.versions import table_path
from hearth.sinks.writers import write_points, write_quarantine
from hearth.sources.tables import read_table

POINT_FIELDS = {f: "double" for f in ups.NUMERIC_FIELDS} | {"ups_status": "string", "device_model": "string"}


def _dumps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ups_dumps", ["device_id", "ts", "seq", "text"])


def status_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed UPS polls, one per distinct (device_id, seq)."""
    return ups.parse_status(_dumps(spark, base))


def status_load(spark: SparkSession, base: str) -> DataFrame:
    """Write complete polls as ``ups`` points tagged by device; quarantine the rest with their text."""
    run = Run(spark, "ups_status_load")
    dumps = _dumps(spark, base)
    polls = run.publish(ups.parse_status(dumps), "polls")
    good = ups.complete_polls(polls)
    write_points(good, table_path(spark, "points", base), "ups", "ts", ["device_id"], POINT_FIELDS, ["device_id", "seq"])
    write_quarantine(ups.incomplete_polls(polls, dumps), f"{run.path}/quarantine")
    return good


def _flagged(spark: SparkSession, base: str, run: Run) -> DataFrame:
    """Polls with alert flags. Parsed polls are stored once per run: the counters read
    them twice (bucket-local windows and the per-bucket summary), and the regex parse
    of the raw text is the expensive step."""
    polls = run.publish(ups.parse_status(_dumps(spark, base)), "polls")
    return ups.flagged_polls(polls)


def _send(run: Run, alerts: DataFrame, kind: F.Column, subject_cols: list[str]) -> DataFrame:
    """Store the alert rows and one outbox message per row; return the rows as written."""
    written = run.publish(alerts, "alerts")
    run.notify(written, "device", "device_id", kind, [F.col(c) for c in subject_cols])
    return written


def sustained_load_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "ups_sustained_load")
    return _send(run, ups.sustained_load_alerts(_flagged(spark, base, run)), F.lit("sustained_load"), ["device_id", "seq"])


def power_events(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "ups_power_events")
    return _send(run, ups.power_events(_flagged(spark, base, run)), F.col("event"), ["device_id", "seq", "event"])


def abnormal_status_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "ups_abnormal_status")
    return _send(run, ups.abnormal_status_alerts(_flagged(spark, base, run)), F.lit("abnormal_status"), ["device_id", "seq"])


def alert_monitor(spark: SparkSession, base: str) -> DataFrame:
    """The whole monitor: points, quarantine, all alert kinds, and their outbox messages."""
    run = Run(spark, "ups_alert_monitor")
    dumps = _dumps(spark, base)
    polls = run.publish(ups.parse_status(dumps), "polls")
    write_points(ups.complete_polls(polls), table_path(spark, "points", base), "ups", "ts", ["device_id"], POINT_FIELDS, ["device_id", "seq"])
    write_quarantine(ups.incomplete_polls(polls, dumps), f"{run.path}/quarantine")
    alerts = run.publish(ups.monitor_alerts(ups.flagged_polls(polls)), "alerts")
    run.notify(alerts, "device", "device_id", F.col("kind"), ["device_id", "seq", "kind"])
    return alerts


def outage_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per UPS outage: when it began, when mains power returned and how long it ran on battery."""
    return ups.outage_durations(_flagged(spark, base, Run(spark, "ups_outage_durations")))


def fleet_daily_health(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: polls, complete polls, outages, alert counts and peak load."""
    return ups.daily_health(_flagged(spark, base, Run(spark, "ups_fleet_daily_health")))


# Reference SQL (DuckDB, tables as views by name): the eight status fields of every distinct poll.
STATUS_FIELDS_SQL = r"""
WITH polls AS (
  SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, text FROM ups_dumps
),
lines AS (
  SELECT device_id, seq, unnest(arr) AS raw_line, generate_subscripts(arr, 1) AS i
  FROM (SELECT device_id, seq, string_split(coalesce(text, ''), chr(10)) AS arr FROM polls)
),
kv AS (
  SELECT device_id, seq, i,
         regexp_replace(substr(line, 1, strpos(line, ':') - 1), '^\s+|\s+$', '', 'g') AS k,
         regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS v
  FROM (SELECT device_id, seq, i, regexp_replace(raw_line, '\r$', '') AS line FROM lines)
  WHERE strpos(line, ':') > 0
),
latest AS (
  SELECT device_id, seq, k, v FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, seq, k ORDER BY i DESC) AS rn FROM kv
  ) WHERE rn = 1
),
wide AS (
  SELECT device_id, seq,
    max(v) FILTER (WHERE k = 'battery.charge') AS charge,
    max(v) FILTER (WHERE k = 'battery.runtime') AS runtime,
    max(v) FILTER (WHERE k = 'battery.voltage') AS bvolt,
    max(v) FILTER (WHERE k = 'input.voltage') AS ivolt,
    max(v) FILTER (WHERE k = 'ups.load') AS load,
    max(v) FILTER (WHERE k = 'ups.realpower.nominal') AS nominal,
    max(v) FILTER (WHERE k = 'ups.status') AS status,
    max(v) FILTER (WHERE k = 'device.model') AS model
  FROM latest GROUP BY device_id, seq
),
typed AS (
  SELECT p.device_id, p.ts, p.seq,
    try_cast(charge AS DOUBLE) AS battery_level,
    try_cast(runtime AS DOUBLE) / 60 AS battery_run_time,
    try_cast(bvolt AS DOUBLE) AS battery_voltage,
    try_cast(ivolt AS DOUBLE) AS input_voltage,
    try_cast(load AS DOUBLE) AS load_percentage,
    try_cast(nominal AS DOUBLE) AS max_power,
    status AS ups_status,
    model AS device_model
  FROM polls p LEFT JOIN wide w USING (device_id, seq)
)
SELECT *, (battery_level IS NOT NULL AND battery_run_time IS NOT NULL AND battery_voltage IS NOT NULL
  AND input_voltage IS NOT NULL AND load_percentage IS NOT NULL AND max_power IS NOT NULL
  AND ups_status IS NOT NULL AND device_model IS NOT NULL) AS complete
FROM typed
"""

_POLLS_SQL = "p AS (" + STATUS_FIELDS_SQL + ")"

_LOAD_ALERTS_SQL = r""",
l AS (SELECT * FROM p WHERE load_percentage IS NOT NULL),
lr AS (
  SELECT *, sum(CASE WHEN load_percentage <= 50 THEN 1 ELSE 0 END)
    OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM l
),
lh AS (SELECT *, row_number() OVER (PARTITION BY device_id, run ORDER BY ts, seq) AS k FROM lr WHERE load_percentage > 50),
load_alerts AS (SELECT device_id, ts, seq, load_percentage FROM lh WHERE k % 46 = 0)"""

_POWER_EVENTS_SQL = r""",
s AS (SELECT * FROM p WHERE ups_status IS NOT NULL),
o AS (
  SELECT *, sum(CASE WHEN ups_status = 'OL CHRG' THEN 1 ELSE 0 END)
    OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS epoch
  FROM s
),
ob AS (SELECT *, row_number() OVER (PARTITION BY device_id, epoch ORDER BY ts, seq) AS n FROM o WHERE ups_status = 'OB DISCHRG'),
outages AS (SELECT device_id, epoch FROM ob GROUP BY device_id, epoch),
power_events AS (
  SELECT device_id, ts, seq, 'power_loss' AS event, n = 1 AS starts FROM ob WHERE (n - 1) % 16 = 0
  UNION ALL
  SELECT o.device_id, o.ts, o.seq, 'power_restored' AS event, false AS starts
  FROM o JOIN outages g ON g.device_id = o.device_id AND g.epoch = o.epoch - 1 WHERE o.ups_status = 'OL CHRG'
)"""

_STATUS_ALERTS_SQL = r""",
a AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS k
  FROM p WHERE ups_status IS NOT NULL AND ups_status NOT IN ('OL', 'OB DISCHRG')
),
status_alerts AS (SELECT device_id, ts, seq, ups_status FROM a WHERE k % 31 = 0)"""

# Reference SQL (DuckDB): sustained-load alerts, written as runs of hot polls between normal ones.
SUSTAINED_LOAD_SQL = "WITH " + _POLLS_SQL + _LOAD_ALERTS_SQL + "\nSELECT * FROM load_alerts"

# Reference SQL (DuckDB): power events, written as epochs between charging polls.
POWER_EVENTS_SQL = "WITH " + _POLLS_SQL + _POWER_EVENTS_SQL + "\nSELECT device_id, ts, seq, event FROM power_events"

# Reference SQL (DuckDB): abnormal-status alerts, every 31st unusual poll.
ABNORMAL_STATUS_SQL = "WITH " + _POLLS_SQL + _STATUS_ALERTS_SQL + "\nSELECT * FROM status_alerts"

# Reference SQL (DuckDB): per device and UTC day, polls, outages and alerts.
DAILY_HEALTH_SQL = "WITH " + _POLLS_SQL + _LOAD_ALERTS_SQL + _POWER_EVENTS_SQL + _STATUS_ALERTS_SQL + r""",
days AS (
  SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS polls, count(*) FILTER (WHERE complete) AS complete,
    max(load_percentage) AS max_load
  FROM p GROUP BY ALL
),
pe AS (
  SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (WHERE event = 'power_loss' AND starts) AS outages,
    count(*) FILTER (WHERE event = 'power_loss') AS power_loss_events
  FROM power_events GROUP BY ALL
),
la AS (SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n FROM load_alerts GROUP BY ALL),
sa AS (SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n FROM status_alerts GROUP BY ALL)
SELECT d.device_id, d.day, d.polls, d.complete, coalesce(pe.outages, 0) AS outages, coalesce(pe.power_loss_events, 0) AS power_loss_events,
  coalesce(la.n, 0) AS sustained_load_alerts, coalesce(sa.n, 0) AS abnormal_status_alerts, d.max_load
FROM days d
LEFT JOIN pe USING (device_id, day) LEFT JOIN la USING (device_id, day) LEFT JOIN sa USING (device_id, day)
"""

# Reference SQL (DuckDB): complete polls as typed rows.
STATUS_LOAD_SQL = "WITH " + _POLLS_SQL + r"""
SELECT device_id, ts, seq, battery_level, battery_run_time, battery_voltage, input_voltage, load_percentage, max_power, ups_status, device_model
FROM p WHERE complete
"""

# Reference SQL (DuckDB): outages as epochs between charging polls that hold on-battery polls.
OUTAGE_DURATIONS_SQL = "WITH " + _POLLS_SQL + _POWER_EVENTS_SQL + r""",
spans AS (
  SELECT device_id, epoch, min(ts) AS started_at, count(*) AS polls_on_battery FROM ob GROUP BY device_id, epoch
),
restores AS (
  SELECT o.device_id, o.epoch - 1 AS epoch, o.ts AS restored_at FROM o WHERE o.ups_status = 'OL CHRG'
)
SELECT s.device_id, (row_number() OVER (PARTITION BY s.device_id ORDER BY s.epoch))::INTEGER AS outage, s.started_at, r.restored_at,
  s.polls_on_battery, round((epoch_us(r.restored_at) - epoch_us(s.started_at)) / 60000000.0, 2) AS minutes_on_battery
FROM spans s LEFT JOIN restores r ON r.device_id = s.device_id AND r.epoch = s.epoch
"""

"""Telemetry jobs over ``sensor_frames`` and ``device_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import telemetry, ups
from hearth.plans.common import Run, as_of_ts
from hearth.sinks.versions import table_path
from hearth.sinks.writers import write_points
from hearth.sources.tables import read_table

MESSAGE_COLUMNS = ["message_id", "device_id", "topic", "received_at", "seq", "payload"]


def _frames(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_frames", ["device_id", "model", "ts", "seq", "frame"])


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_messages", MESSAGE_COLUMNS)


def pms5003_frame_decode(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.pms5003_decode(_frames(spark, base))


def sds011_frame_decode(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.sds011_decode(_frames(spark, base))


def air_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Particulate readings over a limit; one alert message each."""
    run = Run(spark, "air_threshold_alerts")
    alerts = run.publish(telemetry.air_threshold_alerts(telemetry.particulate_readings(_frames(spark, base))))
    run.notify(alerts, "device", "device_id", "air_quality", ["device_id", "seq"])
    return alerts


def sensor_readings_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings in long form, appended as points tagged by device and kind."""
    run = Run(spark, "sensor_readings_load")
    rows = run.publish(telemetry.sensor_readings(_messages(spark, base)))
    points = rows.groupBy("message_id", "device_id", "kind", "received_at").pivot(
        "metric", ["temperature", "humidity", "barometric_pressure", "co2", "tvoc", "power_usage", "voltage", "current"]
    ).agg(F.first("value"))
    fields = {c: "double" for c in points.columns if c not in ("message_id", "device_id", "kind", "received_at")}
    write_points(points, table_path(spark, "points", base), "sensor", "received_at", ["device_id", "kind"], fields, ["message_id"])
    return rows


def host_metrics_load(spark: SparkSession, base: str) -> DataFrame:
    """Host samples of both board types, appended as host points tagged by device."""
    run = Run(spark, "host_metrics_load")
    rows = run.publish(telemetry.host_metrics(_messages(spark, base)))
    write_points(rows, table_path(spark, "points", base), "host", "received_at", ["device_id"],
                 {"cpu_utilization": "double", "ram_gib": "double", "cpu_freq": "double", "cpu_temp": "double", "core_count": "int"}, ["message_id"])
    return rows


def hourly(spark: SparkSession, base: str) -> DataFrame:
    """All device telemetry per hour, stored by day for dashboards that read a range of time."""
    polls = ups.complete_polls(ups.parse_status(read_table(spark, base, "ups_dumps")))
    frames = telemetry.particulate_readings(_frames(spark, base))
    messages = _messages(spark, base)
    sensors = telemetry.sensor_readings(messages).select("device_id", F.col("received_at").alias("time"), F.col("message_id").alias("number"), "metric", "value")
    readings = (
        telemetry.long_readings(polls, ["battery_level", "battery_run_time", "battery_voltage", "input_voltage", "load_percentage"], "ts", "seq")
        .unionByName(telemetry.long_readings(frames, ["pm2_5", "pm10"], "ts", "seq"))
        .unionByName(sensors.filter(~F.isnan("value")))
        .unionByName(telemetry.long_readings(telemetry.host_metrics(messages), ["cpu_utilization", "ram_gib", "cpu_freq", "cpu_temp"], "received_at", "message_id"))
    )
    path = f"{Run(spark, 'telemetry_hourly').path}/hourly"
    rolled = telemetry.hourly(readings).withColumn("date", F.to_date("hour"))
    rolled.hint("rebalance", "date").sortWithinPartitions("date", "hour").write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).drop("date")


# Reference SQL (DuckDB): hourly particulate readings, from the hex digits of each frame.
PARTICULATE_HOURLY_SQL = r"""
WITH f AS (SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, model, hex(frame) AS h FROM sensor_frames),
r AS (
  SELECT device_id, ts, seq, unnest([
    {'metric': 'pm2_5', 'value': CASE WHEN model = 'pms5003' THEN ('0x' || substr(h, 13, 4))::INT::DOUBLE ELSE round(('0x' || substr(h, 7, 2) || substr(h, 5, 2))::INT * 0.1, 4) END},
    {'metric': 'pm10', 'value': CASE WHEN model = 'pms5003' THEN ('0x' || substr(h, 17, 4))::INT::DOUBLE ELSE round(('0x' || substr(h, 11, 2) || substr(h, 9, 2))::INT * 0.1, 4) END}
  ]) AS m
  FROM f WHERE (model = 'pms5003' AND length(h) = 64 AND h LIKE '424D%') OR (model = 'sds011' AND length(h) = 20)
)
SELECT device_id, m.metric AS metric, date_trunc('hour', ts) AS hour, count(*) AS readings, min(m.value) AS min_value, max(m.value) AS max_value,
  avg(m.value) AS mean_value, arg_max(m.value, {'t': ts, 's': seq}) AS last_value
FROM r GROUP BY ALL
"""


def sensor_read_failure_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "sensor_read_failure_alerts")
    alerts = run.publish(telemetry.read_failure_alerts(_messages(spark, base)))
    run.notify(alerts, "device", "device_id", "sensor_read_failure", ["message_id"])
    return alerts


def plug_error_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "plug_error_alerts")
    alerts = run.publish(telemetry.plug_error_alerts(_messages(spark, base)))
    run.notify(alerts, "device", "device_id", F.concat(F.col("error_kind"), F.lit("_errors")), ["message_id"])
    return alerts


def heartbeat_gap_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "heartbeat_gap_alerts")
    gaps = run.publish(telemetry.heartbeat_gaps(_messages(spark, base), as_of_ts()))
    run.notify(gaps, "device", "device_id", "heartbeat_gap", ["device_id", "silent_from"])
    return gaps


# Reference SQL (DuckDB): PMS5003 frames, big-endian words at bytes 4, 6 and 8.
PMS5003_DECODE_SQL = r"""
SELECT DISTINCT ON (device_id, seq) device_id, ts, seq,
  ('0x' || substr(hex(frame), 9, 4))::INTEGER AS pm1,
  ('0x' || substr(hex(frame), 13, 4))::INTEGER AS pm2_5,
  ('0x' || substr(hex(frame), 17, 4))::INTEGER AS pm10
FROM sensor_frames
WHERE model = 'pms5003' AND octet_length(frame) = 32 AND substr(hex(frame), 1, 4) = '424D'
"""

# Reference SQL (DuckDB): SDS011 frames, little-endian words at bytes 2 and 4 in tenths.
SDS011_DECODE_SQL = r"""
SELECT DISTINCT ON (device_id, seq) device_id, ts, seq,
  round(('0x' || substr(hex(frame), 7, 2) || substr(hex(frame), 5, 2))::INTEGER * 0.1, 4) AS pm2_5,
  round(('0x' || substr(hex(frame), 11, 2) || substr(hex(frame), 9, 2))::INTEGER * 0.1, 4) AS pm10
FROM sensor_frames
WHERE model = 'sds011' AND octet_length(frame) = 10
"""

# Reference SQL (DuckDB): particulate readings over either limit.
AIR_THRESHOLD_ALERTS_SQL = r"""
WITH readings AS (
  SELECT device_id, 'pms5003' AS model, ts, seq, pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10 FROM (""" + PMS5003_DECODE_SQL + r""")
  UNION ALL
  SELECT device_id, 'sds011' AS model, ts, seq, pm2_5, pm10 FROM (""" + SDS011_DECODE_SQL + r""")
)
SELECT device_id, model, ts, seq, pm2_5, pm10,
  list_filter([CASE WHEN pm2_5 > 50 THEN 'pm2_5' END, CASE WHEN pm10 > 75 THEN 'pm10' END], lambda x: x IS NOT NULL) AS exceeded
FROM readings WHERE pm2_5 > 50 OR pm10 > 75
"""

# Reference SQL (DuckDB): silences longer than ten minutes, up to 2026-04-01.
HEARTBEAT_GAPS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) device_id, received_at FROM device_messages),
n AS (
  SELECT device_id, received_at AS silent_from,
    coalesce(lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at), TIMESTAMPTZ '2026-04-01 00:00:00+00') AS silent_until
  FROM m
)
SELECT device_id, silent_from, silent_until,
  floor((epoch_us(silent_until) - epoch_us(silent_from)) / 1000000)::BIGINT AS gap_seconds
FROM n WHERE epoch_us(silent_until) - epoch_us(silent_from) > 600000000
"""

# Reference SQL (DuckDB): every 37th device or publish error of each plug.
PLUG_ERROR_ALERTS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) * FROM device_messages WHERE starts_with(topic, 'power/plug/')),
e AS (
  SELECT device_id, json_extract_string(payload, '$.error_kind') AS error_kind, message_id, received_at, seq
  FROM m WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.status') = 'error'
),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, error_kind ORDER BY received_at, seq) AS error_number FROM e)
SELECT device_id, error_kind, message_id, received_at, error_number::INTEGER AS error_number FROM n WHERE error_number % 37 = 0
"""

# Reference SQL (DuckDB): every fifth consecutive failed gas read.
READ_FAILURE_ALERTS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) * FROM device_messages WHERE starts_with(topic, 'sensors/gas/')),
r AS (
  SELECT device_id, message_id, received_at, seq,
    coalesce(json_extract_string(payload, '$.status') = 'error', false) AS failed
  FROM m WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
g AS (
  SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY device_id ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM r
),
f AS (SELECT *, row_number() OVER (PARTITION BY device_id, run ORDER BY received_at, seq) AS k FROM g WHERE failed)
SELECT device_id, message_id, received_at FROM f WHERE k % 5 = 0
"""

_SENSOR_MESSAGES_SQL = r"""
m AS (
  SELECT DISTINCT ON (message_id) * FROM device_messages
  WHERE starts_with(topic, 'sensors/climate/') OR starts_with(topic, 'sensors/gas/') OR starts_with(topic, 'power/plug/')
),
p AS (
  SELECT message_id, device_id, received_at,
    CASE WHEN starts_with(topic, 'sensors/climate/') THEN 'climate' WHEN starts_with(topic, 'sensors/gas/') THEN 'gas' ELSE 'plug' END AS kind,
    regexp_replace(payload, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS j
  FROM m
),
o AS (
  SELECT * FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND coalesce(json_extract_string(j, '$.status') <> 'error', true)
)"""


def _num_sql(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '{path}')::DOUBLE END"


# Reference SQL (DuckDB): typed readings of climate, gas and plug messages in long form.
SENSOR_READINGS_SQL = r"""
WITH""" + _SENSOR_MESSAGES_SQL + r""",
v AS (
  SELECT message_id, device_id, kind, received_at,
    coalesce(""" + _num_sql("$.temperature") + ", " + _num_sql("$.temp") + r""") AS temperature,
    """ + _num_sql("$.humidity") + r""" AS humidity,
    """ + _num_sql("$.barometric_pressure") + r""" AS barometric_pressure,
    """ + _num_sql("$.co2_Levels") + r""" AS co2,
    """ + _num_sql("$.total_volatile_compounds") + r""" AS tvoc,
    """ + _num_sql("$.power_usage") + r""" AS power_usage,
    """ + _num_sql("$.voltage") + r""" AS voltage,
    """ + _num_sql("$.current") + r""" AS current
  FROM o
),
c AS (SELECT * FROM v WHERE kind <> 'climate' OR (temperature IS NOT NULL AND humidity IS NOT NULL))
SELECT * FROM (
  SELECT message_id, device_id, kind, received_at, 'temperature' AS metric, temperature AS value FROM c WHERE kind = 'climate'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'humidity', humidity FROM c WHERE kind = 'climate'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'barometric_pressure', barometric_pressure FROM c WHERE kind = 'climate'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'co2', co2 FROM c WHERE kind = 'gas'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'tvoc', tvoc FROM c WHERE kind = 'gas'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'power_usage', power_usage FROM c WHERE kind = 'plug'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'voltage', voltage FROM c WHERE kind = 'plug'
  UNION ALL SELECT message_id, device_id, kind, received_at, 'current', current FROM c WHERE kind = 'plug'
) WHERE value IS NOT NULL
"""


def _half_up_sql(expr: str, places: int) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {places})::DOUBLE"


# Reference SQL (DuckDB): host samples of both board types in one shape.
HOST_METRICS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) * FROM device_messages WHERE starts_with(topic, 'hosts/metrics/')),
o AS (
  SELECT message_id, device_id, received_at, regexp_replace(payload, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS j
  FROM m
),
v AS (
  SELECT message_id, device_id, received_at,
    coalesce(""" + _num_sql("$.cpuUse") + ", " + _num_sql("$.cpu_utilization") + r""") AS cpu,
    coalesce(""" + _num_sql("$.ramUse") + ", " + _num_sql("$.ram_utilization") + r""") AS ram,
    coalesce(""" + _num_sql("$.cpuFreq") + ", " + _num_sql("$.cpu_freq") + r""") AS freq,
    """ + _num_sql("$.cpuTemp") + r""" AS cpu_temp,
    CASE WHEN json_type(j, '$.coreCount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.coreCount')::DOUBLE::INTEGER END AS core_count
  FROM o WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)
SELECT message_id, device_id, received_at,
  """ + _half_up_sql("cpu", 1) + r""" AS cpu_utilization,
  """ + _half_up_sql("ram / 1073741824", 2) + r""" AS ram_gib,
  """ + _half_up_sql("freq", 1) + r""" AS cpu_freq,
  cpu_temp, core_count
FROM v
"""

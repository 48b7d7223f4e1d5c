"""Feed jobs over landed API responses (``api_payloads``).

Each job validates, flattens and loads one feed for every target at once:
typed points go to a points table, rejects to quarantine with a reason, and
alerts to the outbox.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import feeds, payloads
from hearth.plans.common import Run, as_of_ts
from hearth.sinks.current import CurrentTable
from hearth.sinks.growing import append_new, sizes
from hearth.sinks.versions import table_path
from hearth.sinks.writers import write_points
from hearth.sources.tables import read_table

PAYLOAD_COLUMNS = ["payload_id", "source", "target", "fetched_at", "http_status", "body"]
TAILNET_CITY = "Port Alder"
#: Tables of the feeds that are loaded payload by payload.
FEED_TABLES = [
    "weather_current_load",
    "weather_forecast_load",
    "air_quality_load",
    "stock_quote_load",
    "global_quote_load",
    "ci_usage_load",
    "ci_activity_load",
]


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_payloads", PAYLOAD_COLUMNS)


def payload_intake(spark: SparkSession, base: str) -> DataFrame:
    """Every landing marked usable or given its first failure reason; failures quarantined."""
    run = Run(spark, "payload_intake")
    raw = _payloads(spark, base)
    result = run.publish(payloads.intake(raw).select(*payloads.INTAKE_COLUMNS))
    run.quarantine(result.filter(~F.col("usable")).join(raw.select("payload_id", "body"), "payload_id"))
    return result


def payload_schema_gate(spark: SparkSession, base: str) -> DataFrame:
    """Every schema violation of usable weather, air and quote payloads; failing payloads quarantined."""
    run = Run(spark, "payload_schema_gate")
    result = run.publish(payloads.schema_violations(_payloads(spark, base)))
    reasons = result.groupBy("payload_id", "source").agg(
        F.concat_ws("; ", F.sort_array(F.collect_list(F.concat("path", F.lit(" "), "rule")))).alias("reason")
    )
    run.quarantine(reasons)
    return result


def _validated_load(spark: SparkSession, base: str, source: str, job: str, flatten, measurement: str, tag: str):
    run = Run(spark, job)
    good, bad = payloads.passing(_payloads(spark, base), source)
    rows = run.publish(flatten(good))
    fields = {c: t for c, t in rows.dtypes if c not in ("payload_id", tag, "fetched_at")}
    write_points(rows, table_path(spark, "points", base), measurement, "fetched_at", [tag], fields, ["payload_id"])
    run.quarantine(bad)
    return run, rows, bad


def weather_current_load(spark: SparkSession, base: str) -> DataFrame:
    """Current weather per city; rejected payloads are quarantined and each raises a failure alert."""
    run, rows, bad = _validated_load(spark, base, "weather_current", "weather_current_load", feeds.weather_current, "weather", "city")
    run.notify(bad, "feed", "target", "payload_rejected", ["payload_id"])
    return rows


def weather_forecast_load(spark: SparkSession, base: str) -> DataFrame:
    """First forecast slot per forecast response as predicted weather; empty or invalid forecasts quarantined."""
    run = Run(spark, "weather_forecast_load")
    usable = payloads.usable(_payloads(spark, base), "weather_forecast")
    rows = run.publish(feeds.weather_forecast(usable))
    fields = {c: t for c, t in rows.dtypes if c.startswith("predicted_")}
    write_points(rows, table_path(spark, "points", base), "weather_forecast", "fetched_at", ["city"], fields, ["payload_id"])
    run.quarantine(feeds.forecast_rejects(usable))
    return rows


def air_quality_load(spark: SparkSession, base: str) -> DataFrame:
    """Carbon monoxide and particulates per city, validated before flattening."""
    return _validated_load(spark, base, "air_quality", "air_quality_load", feeds.air_quality, "air_quality", "city")[1]


def stock_quote_load(spark: SparkSession, base: str) -> DataFrame:
    """Normalised stock quotes per symbol."""
    return _validated_load(spark, base, "stock_quote", "stock_quote_load", feeds.stock_quote, "stock_quote", "symbol")[1]


def global_quote_load(spark: SparkSession, base: str) -> DataFrame:
    """Text quote fields as numbers with the percent change from open."""
    run = Run(spark, "global_quote_load")
    rows = run.publish(feeds.global_quote(payloads.usable(_payloads(spark, base), "global_quote")))
    write_points(rows, table_path(spark, "points", base), "global_quote", "fetched_at", ["symbol"],
                 {"open": "double", "price": "double", "change": "double", "change_per": "double"}, ["payload_id"])
    return rows


def ci_usage_load(spark: SparkSession, base: str) -> DataFrame:
    """Total and paid CI minutes per repository; payloads without both totals quarantined."""
    run = Run(spark, "ci_usage_load")
    good, bad = feeds.ci_usage(payloads.usable(_payloads(spark, base), "ci_usage"))
    rows = run.publish(good)
    write_points(rows, table_path(spark, "points", base), "ci_usage", "fetched_at", ["repo"],
                 {"total_minutes": "double", "paid_minutes": "double", "included_minutes": "double"}, ["payload_id"])
    run.quarantine(bad)
    return rows


def ci_activity_load(spark: SparkSession, base: str) -> DataFrame:
    """Run count and newest run per repository; error rows raise alerts instead of points."""
    run = Run(spark, "ci_activity_load")
    rows = run.publish(feeds.ci_activity(payloads.usable(_payloads(spark, base), "ci_runs")))
    ok = rows.filter(F.col("error").isNull())
    write_points(ok, table_path(spark, "points", base), "ci_activity", "fetched_at", ["repo"],
                 {"total_actions": "double", "latest_name": "string", "latest_status": "string"}, ["payload_id"])
    run.notify(rows.filter(F.col("error").isNotNull()), "feed", "repo", F.col("error"), ["payload_id"])
    return rows


def feed_tables(raw: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows that landed payloads add to each feed's table, and the payloads that add none, with a reason."""
    weather, bad_weather = payloads.passing(raw, "weather_current")
    air, bad_air = payloads.passing(raw, "air_quality")
    quotes, bad_quotes = payloads.passing(raw, "stock_quote")
    forecasts = payloads.usable(raw, "weather_forecast")
    usage, bad_usage = feeds.ci_usage(payloads.usable(raw, "ci_usage"))
    activity = feeds.ci_activity(payloads.usable(raw, "ci_runs"))
    tables = {
        "weather_current_load": feeds.weather_current(weather),
        "weather_forecast_load": feeds.weather_forecast(forecasts),
        "air_quality_load": feeds.air_quality(air),
        "stock_quote_load": feeds.stock_quote(quotes),
        "global_quote_load": feeds.global_quote(payloads.usable(raw, "global_quote")),
        "ci_usage_load": usage,
        "ci_activity_load": activity.filter("error is null"),
    }
    rejects = payloads.intake(raw).filter("not usable").select("payload_id", "reason")
    for bad in (bad_weather, bad_air, bad_quotes, feeds.forecast_rejects(forecasts), bad_usage):
        rejects = rejects.union(bad.select("payload_id", "reason"))
    return tables, rejects.union(activity.filter("error is not null").select("payload_id", "error"))


def load_month(spark: SparkSession, base: str, month: date, path: str) -> None:
    """One run: append what the payloads of one UTC month hold to the feeds' tables under ``path``.

    Only that month's payloads and stored rows are read. A second run of the same month adds nothing.
    """
    first = F.lit(month).cast("timestamp")
    raw = _payloads(spark, base).filter((F.col("fetched_at") >= first) & (F.col("fetched_at") < F.add_months(F.lit(month), 1).cast("timestamp")))
    tables, rejects = feed_tables(raw)
    tables["quarantine"] = rejects

    def append(name: str) -> None:
        append_new(tables[name].withColumn("month", F.lit(month)), f"{path}/{name}", ["payload_id"], "month", parts=[month])

    with ThreadPoolExecutor(len(tables)) as pool:  # the tables don't depend on each other
        list(pool.map(append, tables))


def feed_backfill_monthly(spark: SparkSession, base: str) -> DataFrame:
    """How many rows did each month's run add to each feed's table, and how many has the table since?

    A backfill fills tables of its own, so that it can be compared with them before readers are sent there.
    """
    run = Run(spark, "feed_backfill_monthly")
    months = _payloads(spark, base).select(F.trunc("fetched_at", "month").alias("month")).distinct().orderBy("month")
    report, before = [], dict.fromkeys(FEED_TABLES, 0)
    for (month,) in months.collect():
        load_month(spark, base, month, f"{run.path}/tables")
        stored = sizes(spark, {name: f"{run.path}/tables/{name}" for name in FEED_TABLES})
        report += [(month, name, stored[name] - before[name], stored[name]) for name in FEED_TABLES]
        before = stored
    return run.publish(spark.createDataFrame(report, "month date, table_name string, added long, stored long"))


def task_age_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Open tasks of each project's newest payload with their ages.

    In the stored table, only the projects with a payload are replaced. One whose
    newest payload has no open task is left without rows.
    """
    run = Run(spark, "task_age_snapshot")
    latest = payloads.latest_per_target(payloads.usable(_payloads(spark, base), "tasks"))
    tasks = run.publish(feeds.task_age(latest, as_of_ts()), "open_tasks")
    CurrentTable(spark, "open_tasks", "project", base).update(tasks, latest.select(F.col("target").alias("project")))
    return tasks


def rss_item_extract(spark: SparkSession, base: str) -> DataFrame:
    """Feed items with UTC publish times, one row per item element."""
    items = feeds.rss_items(payloads.usable(_payloads(spark, base), "rss"))
    return items.drop("fetched_at")


def product_feed_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Items fresher than a day at fetch time; replaces the fresh-item table and queues one digest per document."""
    run = Run(spark, "product_feed_alerts")
    items = feeds.rss_items(payloads.usable(_payloads(spark, base), "rss"))
    fresh = run.publish(feeds.fresh_feed_items(items), "fresh_items")
    digests = fresh.groupBy("payload_id", "feed").agg(
        F.sort_array(F.collect_list(F.struct("published", "product_alert"))).alias("items")
    )
    run.notify(digests, "feed", "feed", "feed_digest", ["payload_id"])
    return fresh


def image_stability_check(spark: SparkSession, base: str) -> DataFrame:
    """Hours since each tag of each image's newest listing was pushed, and whether it is stable."""
    latest = payloads.latest_per_target(payloads.usable(_payloads(spark, base), "registry_tags"))
    return feeds.image_ages(latest)


def tailnet_device_status(spark: SparkSession, base: str) -> DataFrame:
    """Device liveness per listing; points written and one alert per offline device."""
    run = Run(spark, "tailnet_device_status")
    rows = run.publish(feeds.tailnet_devices(payloads.usable(_payloads(spark, base), "tailnet_devices"), TAILNET_CITY))
    fetched = _payloads(spark, base).select("payload_id", "fetched_at")
    points = rows.join(fetched, "payload_id")
    write_points(points, table_path(spark, "points", base), "tailnet_device", "fetched_at", ["tailnet", "device_name"],
                 {"seconds_since_seen": "long", "heartbeat": "int", "latency_ms": "double"}, ["payload_id", "device_name", "hostname"])
    run.notify(rows.filter("offline_alert"), "device", "device_name", "device_offline", ["payload_id", "device_name"])
    return rows


# Reference SQL (DuckDB): each landing usable or with its first failure reason.
PAYLOAD_INTAKE_SQL = r"""
SELECT payload_id, source, target, fetched_at, reason IS NULL AS usable, reason FROM (
  SELECT *, CASE
    WHEN payload_id <> min(payload_id) OVER (PARTITION BY source, target, fetched_at, body) THEN 'duplicate_landing'
    WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'empty_body'
    WHEN source NOT IN ('rss', 'yield_csv') AND NOT json_valid(body) THEN 'invalid_json'
  END AS reason
  FROM api_payloads
)
"""

_USABLE_SQL = r"""
usable AS (
  SELECT * FROM (
    SELECT *, payload_id = min(payload_id) OVER (PARTITION BY source, target, fetched_at, body) AS first_copy FROM api_payloads
  ) WHERE first_copy AND http_status = 200 AND regexp_replace(coalesce(body, ''), '^\s+|\s+$', '', 'g') <> '' AND json_valid(body)
)"""

# Reference SQL (DuckDB): current weather from schema-valid payloads.
WEATHER_CURRENT_SQL = r"""
WITH""" + _USABLE_SQL + r""",
w AS (SELECT * FROM usable WHERE source = 'weather_current' AND json_type(body) = 'OBJECT'),
ok AS (
  SELECT * FROM w WHERE
    json_type(body, '$.weather') = 'ARRAY' AND json_type(body, '$.weather[0]') = 'OBJECT'
    AND json_type(body, '$.weather[0].main') = 'VARCHAR' AND json_type(body, '$.weather[0].description') = 'VARCHAR'
    AND json_type(body, '$.main') = 'OBJECT'
    AND json_type(body, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.main.temp_min') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.main.temp_max') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.main.pressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.wind') = 'OBJECT'
    AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND (json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT')
         OR (json_type(body, '$.dt') = 'DOUBLE' AND json_extract(body, '$.dt')::DOUBLE = floor(json_extract(body, '$.dt')::DOUBLE)))
)
SELECT payload_id, target AS city, fetched_at,
  json_extract_string(body, '$.weather[0].main') AS weather,
  json_extract_string(body, '$.weather[0].description') AS description,
  json_extract(body, '$.main.temp')::DOUBLE AS temp,
  json_extract(body, '$.main.feels_like')::DOUBLE AS feels_like,
  json_extract(body, '$.main.temp_min')::DOUBLE AS low,
  json_extract(body, '$.main.temp_max')::DOUBLE AS high,
  json_extract(body, '$.main.pressure')::DOUBLE AS barometric_pressure,
  json_extract(body, '$.main.humidity')::DOUBLE AS humidity,
  json_extract(body, '$.wind.speed')::DOUBLE AS wind,
  json_extract(body, '$.dt')::DOUBLE::BIGINT AS time_stamp
FROM ok
"""

# Reference SQL (DuckDB): normalised stock quotes from schema-valid payloads.
STOCK_QUOTE_SQL = r"""
WITH""" + _USABLE_SQL + r""",
ok AS (
  SELECT * FROM usable WHERE source = 'stock_quote' AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.pc') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(body, '$.o') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(body, '$.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(body, '$.dp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT payload_id, target AS symbol, fetched_at,
  json_extract(body, '$.pc')::DOUBLE AS previous_close,
  json_extract(body, '$.o')::DOUBLE AS open,
  json_extract(body, '$.l')::DOUBLE AS last_price,
  json_extract(body, '$.dp')::DOUBLE AS change,
  CASE WHEN json_type(body, '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.c')::DOUBLE END AS current_price,
  CASE WHEN json_type(body, '$.t') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.t')::BIGINT END AS quote_time
FROM ok
"""


# Reference SQL (DuckDB): run count and newest run per CI response, errors as rows.
CI_ACTIVITY_SQL = r"""
WITH""" + _USABLE_SQL + r""",
c AS (SELECT * FROM usable WHERE source = 'ci_runs'),
v AS (
  SELECT payload_id, target AS repo, fetched_at,
    json_type(body, '$.total_count') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS count_ok,
    json_type(body, '$.workflow_runs') = 'ARRAY' AND json_array_length(body, '$.workflow_runs') > 0 AS has_runs,
    body
  FROM c
)
SELECT payload_id, repo, fetched_at,
  CASE WHEN count_ok THEN json_extract(body, '$.total_count')::DOUBLE END AS total_actions,
  CASE WHEN has_runs THEN json_extract_string(body, '$.workflow_runs[0].name') END AS latest_name,
  CASE WHEN has_runs THEN json_extract_string(body, '$.workflow_runs[0].status') END AS latest_status,
  CASE WHEN NOT coalesce(has_runs, false) THEN 'no_workflow_runs' WHEN NOT coalesce(count_ok, false) THEN 'bad_count' END AS error
FROM v
"""

# Reference SQL (DuckDB): open tasks of each project's newest response with their ages at 2026-04-01.
TASK_AGE_SQL = r"""
WITH""" + _USABLE_SQL + r""",
t AS (SELECT * FROM usable WHERE source = 'tasks'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM t) WHERE rn = 1),
items AS (SELECT target AS project, unnest(json_extract(body, '$.data[*]')) AS item FROM newest WHERE json_type(body, '$.data') = 'ARRAY'),
open_items AS (
  SELECT project, json_extract_string(item, '$.gid') AS gid, json_extract_string(item, '$.name') AS name,
    try_cast(trim(json_extract_string(item, '$.created_at')) AS TIMESTAMPTZ) AS created,
    try_cast(trim(json_extract_string(item, '$.modified_at')) AS TIMESTAMPTZ) AS modified
  FROM items WHERE NOT coalesce(json_extract(item, '$.completed')::VARCHAR = 'true', false)
),
ages AS (
  SELECT *, epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(created) AS dc,
    epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(modified) AS dm
  FROM open_items
)
SELECT project, gid, name, strftime(created, '%Y/%m/%d %H:%M') AS created_text, strftime(modified, '%Y/%m/%d %H:%M') AS modified_text,
  sign(dc) * floor((abs(dc) * 2 + 864000000) / 1728000000) / 100 AS days_since_created,
  sign(dm) * floor((abs(dm) * 2 + 864000000) / 1728000000) / 100 AS days_since_modified
FROM ages
"""

# Reference SQL (DuckDB): liveness and latency of every listed network device.
TAILNET_DEVICES_SQL = r"""
WITH""" + _USABLE_SQL + r""",
d AS (
  SELECT payload_id, target AS tailnet, fetched_at, unnest(json_extract(body, '$.devices[*]')) AS item
  FROM usable WHERE source = 'tailnet_devices' AND json_type(body, '$.devices') = 'ARRAY'
),
v AS (
  SELECT payload_id, tailnet, json_extract_string(item, '$.name') AS device_name, json_extract_string(item, '$.hostname') AS hostname,
    trunc((epoch_us(fetched_at) - epoch_us(try_cast(trim(json_extract_string(item, '$.lastSeen')) AS TIMESTAMPTZ))) / 1000000)::BIGINT AS seconds_since_seen,
    json_extract(item, '$.clientConnectivity.latency."Port Alder".latencyMs')::DOUBLE AS latency
  FROM d
)
SELECT payload_id, tailnet, device_name, hostname, seconds_since_seen,
  CASE WHEN seconds_since_seen IS NOT NULL THEN (seconds_since_seen <= 120)::INTEGER END AS heartbeat,
  coalesce(seconds_since_seen > 120, false) AS offline_alert,
  round(latency::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS latency_ms
FROM v
"""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"

# Reference SQL (DuckDB): carbon monoxide and particulates from schema-valid air-quality payloads.
AIR_QUALITY_SQL = r"""
WITH""" + _USABLE_SQL + r""",
ok AS (
  SELECT * FROM usable WHERE source = 'air_quality' AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.list') = 'ARRAY' AND json_type(body, '$.list[0]') = 'OBJECT'
    AND json_type(body, '$.list[0].components') = 'OBJECT'
    AND json_type(body, '$.list[0].components.co') IN """ + _NUM + r"""
    AND json_type(body, '$.list[0].components.pm2_5') IN """ + _NUM + r"""
    AND json_type(body, '$.list[0].components.pm10') IN """ + _NUM + r"""
)
SELECT payload_id, target AS city, fetched_at,
  json_extract(body, '$.list[0].components.co')::DOUBLE AS carbon_monoxide,
  json_extract(body, '$.list[0].components.pm2_5')::DOUBLE AS pm_2,
  json_extract(body, '$.list[0].components.pm10')::DOUBLE AS pm_10
FROM ok
"""

# Reference SQL (DuckDB): CI minutes from usage payloads with numeric totals.
CI_USAGE_SQL = r"""
WITH""" + _USABLE_SQL + r"""
SELECT payload_id, target AS repo, fetched_at,
  json_extract(body, '$.total_minutes_used')::DOUBLE AS total_minutes,
  json_extract(body, '$.total_paid_minutes_used')::DOUBLE AS paid_minutes,
  CASE WHEN json_type(body, '$.included_minutes') IN """ + _NUM + r""" THEN json_extract(body, '$.included_minutes')::DOUBLE END AS included_minutes
FROM usable WHERE source = 'ci_usage'
  AND json_type(body, '$.total_minutes_used') IN """ + _NUM + r""" AND json_type(body, '$.total_paid_minutes_used') IN """ + _NUM + r"""
"""

# Reference SQL (DuckDB): the first forecast slot of each forecast as predicted weather.
WEATHER_FORECAST_SQL = r"""
WITH""" + _USABLE_SQL + r""",
f AS (SELECT *, json_extract(body, '$.list[0]') AS s FROM usable WHERE source = 'weather_forecast' AND json_type(body, '$.list') = 'ARRAY'),
ok AS (
  SELECT * FROM f WHERE s IS NOT NULL AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.weather') = 'ARRAY' AND json_type(s, '$.weather[0]') = 'OBJECT'
    AND json_type(s, '$.weather[0].main') = 'VARCHAR' AND json_type(s, '$.weather[0].description') = 'VARCHAR'
    AND json_type(s, '$.main') = 'OBJECT'
    AND json_type(s, '$.main.temp') IN """ + _NUM + r""" AND json_type(s, '$.main.feels_like') IN """ + _NUM + r"""
    AND json_type(s, '$.main.temp_min') IN """ + _NUM + r""" AND json_type(s, '$.main.temp_max') IN """ + _NUM + r"""
    AND json_type(s, '$.main.pressure') IN """ + _NUM + r""" AND json_type(s, '$.main.humidity') IN """ + _NUM + r"""
    AND json_type(s, '$.wind') = 'OBJECT' AND json_type(s, '$.wind.speed') IN """ + _NUM + r"""
    AND (json_type(s, '$.dt') IN ('BIGINT', 'UBIGINT')
         OR (json_type(s, '$.dt') = 'DOUBLE' AND json_extract(s, '$.dt')::DOUBLE = floor(json_extract(s, '$.dt')::DOUBLE)))
)
SELECT payload_id, target AS city, fetched_at,
  json_extract_string(s, '$.weather[0].main') AS predicted_weather,
  json_extract_string(s, '$.weather[0].description') AS predicted_description,
  json_extract(s, '$.main.temp')::DOUBLE AS predicted_temp,
  json_extract(s, '$.main.feels_like')::DOUBLE AS predicted_feels_like,
  json_extract(s, '$.main.temp_min')::DOUBLE AS predicted_low,
  json_extract(s, '$.main.temp_max')::DOUBLE AS predicted_high,
  json_extract(s, '$.main.pressure')::DOUBLE AS predicted_barometric_pressure,
  json_extract(s, '$.main.humidity')::DOUBLE AS predicted_humidity,
  json_extract(s, '$.wind.speed')::DOUBLE AS predicted_wind,
  json_extract(s, '$.dt')::DOUBLE::BIGINT AS predicted_time_stamp
FROM ok
"""

# Reference SQL (DuckDB): text quote fields as decimals and the percent change from open.
GLOBAL_QUOTE_SQL = r"""
WITH""" + _USABLE_SQL + r""",
q AS (
  SELECT payload_id, target AS symbol, fetched_at,
    try_cast(trim(json_extract_string(body, '$."Global Quote"."02. open"')) AS DECIMAL(30, 12)) AS o,
    try_cast(trim(json_extract_string(body, '$."Global Quote"."05. price"')) AS DECIMAL(30, 12)) AS p,
    try_cast(trim(json_extract_string(body, '$."Global Quote"."09. change"')) AS DECIMAL(30, 12)) AS c
  FROM usable WHERE source = 'global_quote' AND json_type(body, '$."Global Quote"') = 'OBJECT'
)
SELECT payload_id, symbol, fetched_at, o::DOUBLE AS open, p::DOUBLE AS price, c::DOUBLE AS change,
  CASE WHEN o <> 0 THEN (sign(c * o) * floor((abs(c) * 100000000 / abs(o) * 2 + 10000) / 20000) / 10000 * 100)::DOUBLE END AS change_per
FROM q
"""

# Reference SQL (DuckDB): age and stability of every tag in each image's newest listing.
IMAGE_AGES_SQL = r"""
WITH""" + _USABLE_SQL + r""",
r AS (SELECT * FROM usable WHERE source = 'registry_tags'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM r) WHERE rn = 1),
t AS (SELECT target AS image, fetched_at, unnest(json_extract(body, '$.results[*]')) AS item FROM newest WHERE json_type(body, '$.results') = 'ARRAY'),
v AS (
  SELECT image, json_extract_string(item, '$.name') AS tag,
    try_cast(trim(json_extract_string(item, '$.last_updated')) AS TIMESTAMPTZ) AS pushed_at, fetched_at
  FROM t
),
a AS (SELECT *, floor(epoch_us(fetched_at) / 1000000) - floor(epoch_us(pushed_at) / 1000000) AS secs FROM v)
SELECT image, tag, pushed_at,
  (sign(secs) * floor((abs(secs) * 2 + 36) / 72) / 100)::DOUBLE AS age_hours,
  coalesce(sign(secs) * floor((abs(secs) * 2 + 36) / 72) / 100 > 1, false) AS stable
FROM a
"""


def _gate_sql() -> str:
    """Build the schema-gate reference SQL: one SELECT per (source, JSON path)."""
    ok = {
        "object": "= 'OBJECT'", "array": "= 'ARRAY'", "string": "= 'VARCHAR'", "number": "IN " + _NUM,
    }

    def type_ok(path: str, kind: str) -> str:
        t = f"json_type(body, '{path}')"
        if kind == "integer":
            return (f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND "
                    f"json_extract(body, '{path}')::DOUBLE = floor(json_extract(body, '{path}')::DOUBLE)))")
        return f"coalesce({t} {ok[kind]}, false)"

    # (source, shown path, JSON path, kind, ancestors as (JSON path, kind))
    nodes = []
    weather_root = [("$", "object")]
    nodes += [("weather_current", "weather", "$.weather", "array", weather_root),
              ("weather_current", "weather[0]", "$.weather[0]", "object", weather_root + [("$.weather", "array")])]
    for f in ("main", "description"):
        nodes.append(("weather_current", f"weather[0].{f}", f"$.weather[0].{f}", "string",
                      weather_root + [("$.weather", "array"), ("$.weather[0]", "object")]))
    nodes.append(("weather_current", "main", "$.main", "object", weather_root))
    for f in ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"):
        nodes.append(("weather_current", f"main.{f}", f"$.main.{f}", "number", weather_root + [("$.main", "object")]))
    nodes += [("weather_current", "wind", "$.wind", "object", weather_root),
              ("weather_current", "wind.speed", "$.wind.speed", "number", weather_root + [("$.wind", "object")]),
              ("weather_current", "dt", "$.dt", "integer", weather_root)]
    air = [("$", "object")]
    nodes += [("air_quality", "list", "$.list", "array", air),
              ("air_quality", "list[0]", "$.list[0]", "object", air + [("$.list", "array")]),
              ("air_quality", "list[0].components", "$.list[0].components", "object", air + [("$.list", "array"), ("$.list[0]", "object")])]
    for f in ("co", "pm2_5", "pm10"):
        nodes.append(("air_quality", f"list[0].components.{f}", f"$.list[0].components.{f}", "number",
                      air + [("$.list", "array"), ("$.list[0]", "object"), ("$.list[0].components", "object")]))
    for f in ("pc", "o", "l", "dp"):
        nodes.append(("stock_quote", f, f"$.{f}", "number", [("$", "object")]))

    parts = []
    for source, shown, path, kind, ancestors in nodes:
        reached = " AND ".join(type_ok(p, k) for p, k in ancestors)
        t = f"json_type(body, '{path}')"
        rule = (f"CASE WHEN {t} IS NULL THEN 'missing' WHEN {t} = 'NULL' THEN 'null' "
                f"WHEN NOT {type_ok(path, kind)} THEN 'wrong_type' END")
        parts.append(f"SELECT payload_id, source, '{shown}' AS path, {rule} AS rule FROM g WHERE source = '{source}' AND {reached}")
    for source in ("weather_current", "air_quality", "stock_quote"):
        parts.append(f"SELECT payload_id, source, '$' AS path, 'wrong_type' AS rule FROM g "
                     f"WHERE source = '{source}' AND NOT {type_ok('$', 'object')}")
    return ("WITH" + _USABLE_SQL + ",\ng AS (SELECT * FROM usable WHERE source IN ('weather_current', 'air_quality', 'stock_quote'))\n"
            "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE rule IS NOT NULL\n")


# Reference SQL (DuckDB): every schema violation of usable weather, air and quote payloads.
SCHEMA_GATE_SQL = _gate_sql()

"""Rate-series jobs: bond series and yield curves from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import payloads, rates
from hearth.plans.common import Run
from hearth.plans.feeds import _USABLE_SQL, _payloads


def _yield_rows(spark: SparkSession, base: str) -> DataFrame:
    return rates.yield_csv_rows(payloads.usable(_payloads(spark, base), "yield_csv"))


def bond_rate_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Each series' table rebuilt from its newest response; replaces the series table."""
    run = Run(spark, "bond_rate_backfill")
    latest = payloads.latest_per_target(payloads.usable(_payloads(spark, base), "bond_series"))
    return run.publish(rates.bond_backfill(latest), "series")


def bond_rate_latest_append(spark: SparkSession, base: str) -> DataFrame:
    """Replays responses per series, appending only newer entries; alerts on failed validation."""
    run = Run(spark, "bond_rate_latest_append")
    usable = payloads.usable(_payloads(spark, base), "bond_series")
    stored = run.publish(rates.bond_latest_append(usable), "series")
    run.notify(rates.bond_validation_failures(usable), "feed", "target", "bond_validation_failed", ["payload_id"])
    return stored


def yield_csv_parse(spark: SparkSession, base: str) -> DataFrame:
    return _yield_rows(spark, base).drop("fetched_at")


def yield_curve_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean curve table appended to the stored curves; the written row count is recorded."""
    run = Run(spark, "yield_curve_load")
    stored = run.publish(rates.yield_curve_clean(_yield_rows(spark, base)), "curves")
    run.spark.createDataFrame([(stored.count(),)], "rows long").write.parquet(f"{run.path}/row_count")
    return stored


def yield_curve_daily_append(spark: SparkSession, base: str) -> DataFrame:
    run = Run(spark, "yield_curve_daily_append")
    return run.publish(rates.yield_curve_daily_append(_yield_rows(spark, base)), "curves")


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return rates.yield_curve_snapshots(rates.yield_curve_clean(_yield_rows(spark, base)))


def yield_curve_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Four snapshot curves per curve as tenor rows; replaces the prepared table."""
    run = Run(spark, "yield_curve_prepare")
    return run.publish(_prepared(spark, base), "prepared")


def yield_curve_transpose(spark: SparkSession, base: str) -> DataFrame:
    return rates.yield_curve_side_by_side(_prepared(spark, base))


# Reference SQL (DuckDB): each series' newest response, first 1,200 entries, clean, one per date.
BOND_BACKFILL_SQL = r"""
WITH""" + _USABLE_SQL + r""",
b AS (SELECT * FROM usable WHERE source = 'bond_series'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM b) WHERE rn = 1),
arr AS (SELECT target AS series, json_extract(body, '$.data[*]') AS items FROM newest WHERE json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT series, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM arr),
v AS (
  SELECT series, pos, trim(json_extract_string(item, '$.date')) AS dt, trim(json_extract_string(item, '$.value')) AS val
  FROM e WHERE pos <= 1200
),
ok AS (
  SELECT series, pos, try_strptime(dt, '%Y-%m-%d')::DATE AS date, val::DOUBLE AS rate FROM v
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
)
SELECT series, date, rate FROM (SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY pos) AS rn FROM ok) WHERE rn = 1
"""

# Reference SQL (DuckDB): complete curve days, newest file winning per curve and date.
YIELD_CURVE_LOAD_SQL = r"""
WITH y AS (
  SELECT * FROM (
    SELECT *, payload_id = min(payload_id) OVER (PARTITION BY source, target, fetched_at, body) AS first_copy FROM api_payloads
  ) WHERE first_copy AND http_status = 200 AND source = 'yield_csv' AND regexp_replace(coalesce(body, ''), '^\s+|\s+$', '', 'g') <> ''
),
l AS (SELECT payload_id, target, fetched_at, string_split(body, chr(10)) AS lines FROM y),
h AS (SELECT *, list_transform(string_split(regexp_replace(lines[1], '\r$', ''), ','), lambda x: trim(x)) AS header FROM l),
r AS (SELECT payload_id, target, fetched_at, header, unnest(lines[2:]) AS raw FROM h),
c AS (SELECT payload_id, target, fetched_at, header, list_transform(string_split(regexp_replace(raw, '\r$', ''), ','), lambda x: regexp_replace(trim(x), '^[+-]?(nan|inf|infinity)$', '', 'i')) AS cells FROM r WHERE trim(regexp_replace(raw, '\r$', '')) <> ''),
v AS (
  SELECT payload_id, target AS curve, fetched_at,
    try_strptime(trim(cells[list_position(header, 'Date')]), '%m/%d/%Y')::DATE AS date,
    try_cast(trim(cells[list_position(header, '1 Mo')]) AS DOUBLE) AS "1_mo",
    try_cast(trim(cells[list_position(header, '2 Mo')]) AS DOUBLE) AS "2_mo",
    try_cast(trim(cells[list_position(header, '3 Mo')]) AS DOUBLE) AS "3_mo",
    try_cast(trim(cells[list_position(header, '4 Mo')]) AS DOUBLE) AS "4_mo",
    try_cast(trim(cells[list_position(header, '6 Mo')]) AS DOUBLE) AS "6_mo",
    try_cast(trim(cells[list_position(header, '1 Yr')]) AS DOUBLE) AS "1_yr",
    try_cast(trim(cells[list_position(header, '2 Yr')]) AS DOUBLE) AS "2_yr",
    try_cast(trim(cells[list_position(header, '3 Yr')]) AS DOUBLE) AS "3_yr",
    try_cast(trim(cells[list_position(header, '5 Yr')]) AS DOUBLE) AS "5_yr",
    try_cast(trim(cells[list_position(header, '7 Yr')]) AS DOUBLE) AS "7_yr",
    try_cast(trim(cells[list_position(header, '10 Yr')]) AS DOUBLE) AS "10_yr",
    try_cast(trim(cells[list_position(header, '20 Yr')]) AS DOUBLE) AS "20_yr",
    try_cast(trim(cells[list_position(header, '30 Yr')]) AS DOUBLE) AS "30_yr"
  FROM c
),
full_days AS (
  SELECT * FROM v WHERE date IS NOT NULL AND "1_mo" IS NOT NULL AND "2_mo" IS NOT NULL AND "3_mo" IS NOT NULL AND "4_mo" IS NOT NULL
    AND "6_mo" IS NOT NULL AND "1_yr" IS NOT NULL AND "2_yr" IS NOT NULL AND "3_yr" IS NOT NULL AND "5_yr" IS NOT NULL
    AND "7_yr" IS NOT NULL AND "10_yr" IS NOT NULL AND "20_yr" IS NOT NULL AND "30_yr" IS NOT NULL
)
SELECT curve, date, "1_mo", "2_mo", "3_mo", "4_mo", "6_mo", "1_yr", "2_yr", "3_yr", "5_yr", "7_yr", "10_yr", "20_yr", "30_yr"
FROM (SELECT *, row_number() OVER (PARTITION BY curve, date ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM full_days) WHERE rn = 1
"""

# Reference SQL (DuckDB): every dated CSV line of every usable curve file.
YIELD_CSV_ROWS_SQL = YIELD_CURVE_LOAD_SQL.split("full_days AS (")[0].rstrip().rstrip(",") + r"""
SELECT payload_id, curve, date, "1_mo", "2_mo", "3_mo", "4_mo", "6_mo", "1_yr", "2_yr", "3_yr", "5_yr", "7_yr", "10_yr", "20_yr", "30_yr"
FROM v WHERE date IS NOT NULL
"""

_TENOR_ROWS_SQL = r"""
ranked AS (SELECT *, row_number() OVER (PARTITION BY curve ORDER BY date DESC) AS r FROM clean),
picked AS (
  SELECT *, 'latest' AS snapshot FROM ranked WHERE r = 1
  UNION ALL SELECT *, 'six_month' FROM ranked WHERE r = 125
  UNION ALL SELECT *, 'year_ago' FROM ranked WHERE r = 251
  UNION ALL SELECT *, 'baseline' FROM ranked WHERE date = DATE '2026-01-02'
),
tenors AS (
  SELECT curve, snapshot, date, unnest(['1mo', '2mo', '3mo', '4mo', '6mo', '1yr', '2yr', '3yr', '5yr', '7yr', '10yr', '20yr', '30yr']) AS ttm,
    unnest(range(1, 14)) AS tenor_order,
    unnest(["1_mo", "2_mo", "3_mo", "4_mo", "6_mo", "1_yr", "2_yr", "3_yr", "5_yr", "7_yr", "10_yr", "20_yr", "30_yr"]) AS ytm
  FROM picked
)"""

# Reference SQL (DuckDB): latest, six-month, year-ago and baseline curves as tenor rows.
YIELD_CURVE_PREPARE_SQL = "WITH clean AS (" + YIELD_CURVE_LOAD_SQL + ")," + _TENOR_ROWS_SQL + r"""
SELECT curve, snapshot, date, ttm, tenor_order::INTEGER AS tenor_order, ytm FROM tenors
"""

# Reference SQL (DuckDB): the four snapshot curves side by side per bond term.
YIELD_CURVE_TRANSPOSE_SQL = "WITH clean AS (" + YIELD_CURVE_LOAD_SQL + ")," + _TENOR_ROWS_SQL + r"""
SELECT curve, ttm AS bond_term, tenor_order::INTEGER AS tenor_order,
  max(ytm) FILTER (WHERE snapshot = 'latest') AS latest,
  max(ytm) FILTER (WHERE snapshot = 'six_month') AS six_month,
  max(ytm) FILTER (WHERE snapshot = 'year_ago') AS year_ago,
  max(ytm) FILTER (WHERE snapshot = 'baseline') AS baseline
FROM tenors GROUP BY curve, ttm, tenor_order
"""

# Reference SQL (DuckDB): replay of daily curve files, newest complete day appended only when after the stored maximum.
YIELD_DAILY_APPEND_SQL = "WITH rows_ AS (" + YIELD_CSV_ROWS_SQL + r"""),
meta AS (SELECT payload_id, fetched_at FROM api_payloads),
full_days AS (
  SELECT r.*, m.fetched_at FROM rows_ r JOIN meta m USING (payload_id)
  WHERE "1_mo" IS NOT NULL AND "2_mo" IS NOT NULL AND "3_mo" IS NOT NULL AND "4_mo" IS NOT NULL AND "6_mo" IS NOT NULL
    AND "1_yr" IS NOT NULL AND "2_yr" IS NOT NULL AND "3_yr" IS NOT NULL AND "5_yr" IS NOT NULL AND "7_yr" IS NOT NULL
    AND "10_yr" IS NOT NULL AND "20_yr" IS NOT NULL AND "30_yr" IS NOT NULL
),
offers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY date DESC) AS k FROM full_days) WHERE k = 1),
walk AS (
  SELECT *, max(date) OVER (PARTITION BY curve ORDER BY fetched_at, payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM offers
)
SELECT curve, date, payload_id, "1_mo", "2_mo", "3_mo", "4_mo", "6_mo", "1_yr", "2_yr", "3_yr", "5_yr", "7_yr", "10_yr", "20_yr", "30_yr"
FROM walk WHERE before_max IS NULL OR date > before_max
"""

# Reference SQL (DuckDB): replay of bond responses per series: backfill from the first, then newer first entries only.
BOND_APPEND_SQL = r"""
WITH""" + _USABLE_SQL + r""",
b AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY fetched_at, payload_id) AS landing FROM usable WHERE source = 'bond_series'),
arr AS (SELECT payload_id, target AS series, fetched_at, landing, json_extract(body, '$.data[*]') AS items FROM b WHERE json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT payload_id, series, fetched_at, landing, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM arr),
v AS (
  SELECT payload_id, series, fetched_at, landing, pos, trim(json_extract_string(item, '$.date')) AS dt, trim(json_extract_string(item, '$.value')) AS val
  FROM e WHERE (landing = 1 AND pos <= 1200) OR (landing > 1 AND pos = 1)
),
ok AS (
  SELECT payload_id, series, fetched_at, landing, pos, try_strptime(dt, '%Y-%m-%d')::DATE AS date, val::DOUBLE AS rate FROM v
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
),
backfill AS (
  SELECT series, date, rate, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY pos) AS k FROM ok WHERE landing = 1
  ) WHERE k = 1
),
start AS (SELECT series, max(date) AS start_max FROM backfill GROUP BY series),
offers AS (
  SELECT o.*, s.start_max,
    max(o.date) OVER (PARTITION BY o.series ORDER BY o.fetched_at, o.payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM ok o LEFT JOIN start s USING (series) WHERE o.landing > 1
)
SELECT series, date, rate, payload_id FROM backfill
UNION ALL
SELECT series, date, rate, payload_id FROM offers
WHERE greatest(start_max, before_max) IS NULL OR date > greatest(start_max, before_max)
"""

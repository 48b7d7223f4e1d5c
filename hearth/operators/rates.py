"""Dated rate series: bond series from JSON responses and yield curves from CSV files.

Stored tables only grow by rows dated after everything already stored. A
replay of many landings per series is a running maximum over the series'
landings in order, so it is one window per series instead of a loop on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import jsonv
from hearth.functions.text import strip_ws
from hearth.operators.sequence import Cumulative, cumulative

BACKFILL_ENTRIES = 1200
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# CSV header of each tenor, its column name and its label in prepared curves, in tenor order.
TENORS = [
    ("1 Mo", "1_mo", "1mo"),
    ("2 Mo", "2_mo", "2mo"),
    ("3 Mo", "3_mo", "3mo"),
    ("4 Mo", "4_mo", "4mo"),
    ("6 Mo", "6_mo", "6mo"),
    ("1 Yr", "1_yr", "1yr"),
    ("2 Yr", "2_yr", "2yr"),
    ("3 Yr", "3_yr", "3yr"),
    ("5 Yr", "5_yr", "5yr"),
    ("7 Yr", "7_yr", "7yr"),
    ("10 Yr", "10_yr", "10yr"),
    ("20 Yr", "20_yr", "20yr"),
    ("30 Yr", "30_yr", "30yr"),
]
TENOR_COLUMNS = [c for _, c, _ in TENORS]
SNAPSHOTS = ["latest", "six_month", "year_ago", "baseline"]


def _landing_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("payload_id")]


# ------------------------------------------------------------------ bond series


def bond_entries(usable: DataFrame, n: int) -> DataFrame:
    """The first ``n`` listed entries of each landing, then only those with a real date
    and a decimal rate. ``pos`` keeps the listing order."""
    listed = usable.select(
        "payload_id", F.col("target").alias("series"), "fetched_at",
        F.posexplode(F.slice(jsonv.items(F.col("v"), "$.data"), 1, n)).alias("pos", "item"),
    )
    date_text = strip_ws(F.try_variant_get(F.col("item"), "$.date", "string"))
    value_text = strip_ws(F.try_variant_get(F.col("item"), "$.value", "string"))
    entries = listed.select(
        "payload_id", "series", "fetched_at", "pos",
        F.when(date_text.rlike(ISO_DATE_TEXT), F.try_to_date(date_text, "yyyy-MM-dd")).alias("date"),
        F.when(value_text.rlike(DECIMAL_TEXT), value_text.try_cast("double")).alias("rate"),
    )
    return entries.filter(F.col("date").isNotNull() & F.col("rate").isNotNull())


def _first_per_date(entries: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys, "date").orderBy("pos")
    return entries.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def bond_backfill(latest: DataFrame, n: int = BACKFILL_ENTRIES) -> DataFrame:
    """Series table from each series' newest landing: up to ``n`` entries, clean, one per date."""
    entries = _first_per_date(bond_entries(latest, n), ["series"])
    return entries.select("series", "date", "rate")


def bond_latest_append(usable: DataFrame, n: int = BACKFILL_ENTRIES) -> DataFrame:
    """Replay every landing of each series into the stored table.

    The first landing backfills up to ``n`` entries; each later landing offers
    its first entry, which is stored only if dated strictly after the stored
    maximum so far. Because an offer that is not stored is never above that
    maximum, the maximum before landing k is the running maximum of the
    backfill and every earlier offer.
    """
    # found by an aggregate, so that no parsed document is sorted or shuffled
    first_ids = usable.groupBy("target").agg(F.min(F.struct(*_landing_order()))["payload_id"].alias("payload_id")).select("payload_id")
    first = usable.join(first_ids, "payload_id", "left_semi")
    later = usable.join(first_ids, "payload_id", "left_anti")

    backfill = _first_per_date(bond_entries(first, n), ["series"]).select("series", "date", "rate", "payload_id")
    offers = bond_entries(later, 1).select("series", "date", "rate", "payload_id", "fetched_at")
    start = backfill.groupBy("series").agg(F.max("date").alias("_start_max"))
    offers = offers.join(start, "series", "left")
    offers = cumulative(offers, ["series"], ["fetched_at", "payload_id"], "fetched_at",
                        [Cumulative("_offered_max", F.col("date"), agg="max")], bucket_seconds=30 * 86400)
    stored_max = F.greatest(F.col("_start_max"), F.col("_offered_max"))
    appended = offers.withColumn("_max", stored_max).filter(F.col("_max").isNull() | (F.col("date") > F.col("_max")))
    return backfill.unionByName(appended.select("series", "date", "rate", "payload_id"))


def bond_validation_failures(usable: DataFrame) -> DataFrame:
    """Landings whose first entry is missing or has a bad date or rate."""
    firsts = bond_entries(usable, 1).select("payload_id")
    return usable.join(firsts, "payload_id", "left_anti").select(
        "payload_id", "source", "target", "fetched_at", F.lit("bad_first_entry").alias("reason")
    )


# ------------------------------------------------------------------ yield curves


def _cells(line: Column) -> Column:
    """The trimmed cells of a CSV line. A cell may be quoted; it can then hold commas, and quotes written twice."""
    outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    unquoted = lambda c: F.replace(F.regexp_extract(c, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    quoted = F.transform(
        F.transform(F.split(line, outside_quotes), strip_ws),
        lambda c: strip_ws(F.when(c.startswith('"') & c.endswith('"') & (F.length(c) > 1), unquoted(c)).otherwise(c)),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.transform(F.split(line, ","), strip_ws))


def yield_csv_rows(usable: DataFrame) -> DataFrame:
    """One typed row per dated CSV line, tenors found by trimmed header name."""
    lines = F.split(F.col("body"), "\n")
    lines = F.transform(lines, lambda ln: F.regexp_replace(ln, "\r$", ""))
    header = _cells(F.get(lines, 0))
    staged = usable.select(
        "payload_id", F.col("target").alias("curve"), "fetched_at",
        header.alias("header"),
        F.explode(F.slice(lines, 2, F.size(lines))).alias("line"),
    ).filter(strip_ws(F.col("line")) != "")
    staged = jsonv.materialize(staged, _cells(F.col("line")), "cells")
    cells = F.col("cells")

    def cell(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name))
        return F.when(idx > 0, F.get(cells, (idx - 1).cast("int")))

    parsed = staged.select(
        "payload_id", "curve", "fetched_at",
        F.try_to_date(cell("Date"), "MM/dd/yyyy").alias("date"),
        *[F.when(cell(h).rlike(DECIMAL_TEXT), cell(h).try_cast("double")).alias(c) for h, c, _ in TENORS],
    )
    return parsed.filter(F.col("date").isNotNull())


def _complete(rows: DataFrame) -> Column:
    ok = F.lit(True)
    for c in TENOR_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return ok


def yield_curve_clean(rows: DataFrame) -> DataFrame:
    """Complete days only; for each (curve, date) the row of the newest file."""
    full = rows.filter(_complete(rows))
    w = Window.partitionBy("curve", "date").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return full.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("curve", "date", *TENOR_COLUMNS)


def yield_curve_daily_append(rows: DataFrame) -> DataFrame:
    """Replay files per curve: each offers its newest complete day, stored only when after
    the stored maximum (running maximum of earlier offers, as for bond series)."""
    full = rows.filter(_complete(rows))
    newest = Window.partitionBy("payload_id").orderBy(F.col("date").desc())
    offers = full.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn")
    before = Window.partitionBy("curve").orderBy("fetched_at", "payload_id").rowsBetween(Window.unboundedPreceding, -1)
    offers = offers.withColumn("_max", F.max("date").over(before))
    stored = offers.filter(F.col("_max").isNull() | (F.col("date") > F.col("_max")))
    return stored.select("curve", "date", "payload_id", *TENOR_COLUMNS)


def yield_curve_snapshots(clean: DataFrame, baseline: str = "2026-01-02") -> DataFrame:
    """Latest, six-month (125th newest row), year-ago (251st) and baseline-dated curves
    per curve, each as 13 (ttm, tenor_order, ytm) rows."""
    w = Window.partitionBy("curve").orderBy(F.col("date").desc())
    ranked = clean.withColumn("_rank", F.row_number().over(w))
    snapshot = (
        F.when(F.col("_rank") == 1, F.array(F.lit("latest")))
        .when(F.col("_rank") == 125, F.array(F.lit("six_month")))
        .when(F.col("_rank") == 251, F.array(F.lit("year_ago")))
        .otherwise(F.array())
    )
    snapshot = F.when(F.col("date") == F.lit(baseline).cast("date"), F.array_union(snapshot, F.array(F.lit("baseline")))).otherwise(snapshot)
    picked = ranked.filter((F.col("_rank").isin(1, 125, 251)) | (F.col("date") == F.lit(baseline).cast("date")))
    picked = picked.select("curve", "date", F.explode(snapshot).alias("snapshot"), *TENOR_COLUMNS)
    tenors = F.array(*[
        F.struct(F.lit(label).alias("ttm"), F.lit(i + 1).alias("tenor_order"), F.col(c).alias("ytm"))
        for i, (_, c, label) in enumerate(TENORS)
    ])
    return picked.select("curve", "snapshot", "date", F.inline(tenors))


def yield_curve_side_by_side(prepared: DataFrame) -> DataFrame:
    """One row per (curve, bond term) with the four snapshots as columns."""
    return (
        prepared.groupBy("curve", F.col("ttm").alias("bond_term"), "tenor_order")
        .pivot("snapshot", SNAPSHOTS)
        .agg(F.first("ytm"))
    )

"""Job-run records: fold stage logs into per-target outcomes and summarise each run.

A stage log has one event per (run, target, stage). Events of one target run
are few (one per stage), so they are gathered per (run_id, target_key) and
folded in event order with array functions; run summaries are then plain
aggregations over those rows and the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_COLUMNS = [
    "run_id", "pipeline", "target_key", "last_stage", "stage_count", "metadata", "errors", "warnings",
    "started_at", "ended_at", "duration_seconds", "result",
]


def distinct_events(stages: DataFrame) -> DataFrame:
    return stages.dropDuplicates(["event_id"])


def _merge_maps(events: Column) -> Column:
    """Merge the events' metadata maps in order; a later value wins for the same key."""
    entries = F.flatten(F.transform(events, lambda e: F.coalesce(e["metadata"], F.array().cast("array<struct<key:string,value:string>>"))))
    keys = F.array_distinct(F.transform(entries, lambda x: x["key"]))
    values = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda x: x["key"] == k), -1)["value"])
    return F.map_from_arrays(keys, values)


def rollup(events: DataFrame) -> DataFrame:
    """One row per (run_id, target_key) with the folded stage history."""
    ev = distinct_events(events)
    grouped = ev.groupBy("run_id", "target_key").agg(
        F.first("pipeline").alias("pipeline"),
        # maps are not orderable, so each event carries its metadata as an entry array
        F.sort_array(F.collect_list(F.struct(
            "event_at", "event_id", "stage", F.map_entries("metadata").alias("metadata"), "error", "warning"
        ))).alias("_ev"),
    )
    ev_col = F.col("_ev")
    merged = _merge_maps(ev_col)
    out = grouped.select(
        "run_id", "pipeline", "target_key",
        F.element_at(ev_col, -1)["stage"].alias("last_stage"),
        F.size(ev_col).cast("long").alias("stage_count"),
        merged.alias("metadata"),
        F.filter(F.transform(ev_col, lambda e: e["error"]), lambda x: x.isNotNull()).alias("errors"),
        F.filter(F.transform(ev_col, lambda e: e["warning"]), lambda x: x.isNotNull()).alias("warnings"),
        F.element_at(ev_col, 1)["event_at"].alias("started_at"),
        F.element_at(ev_col, -1)["event_at"].alias("ended_at"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000
    return out.withColumn("duration_seconds", duration.cast("double")).withColumn(
        "result", F.coalesce(F.try_element_at(F.col("metadata"), F.lit("result")), F.lit("incomplete"))
    ).select(*ROLLUP_COLUMNS)


def _mean_model_seconds(latency_ms: Column) -> Column:
    mean_ms = F.avg(latency_ms.try_cast("decimal(20,0)"))
    return F.round(mean_ms / 1000, 2).cast("double")


def _count_result(*results: str) -> Column:
    return F.count_if(F.col("result").isin(*results)).cast("long")


def ingestion_summary(rolled: DataFrame) -> DataFrame:
    r = rolled.filter(F.col("pipeline") == "page_ingest")
    agg = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("targets"),
        _count_result("skipped_disabled").alias("skipped"),
        _count_result("queued", "unchanged").alias("succeeded"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    failed = F.col("targets") - F.col("skipped") - F.col("succeeded")
    return agg.select(
        "run_id", "targets", (F.col("targets") - F.col("skipped")).alias("enabled"), "succeeded",
        failed.alias("failed"), "skipped",
        F.when(failed > 0, F.lit("completed_with_errors")).otherwise(F.lit("completed")).alias("status"),
        "started_at", "ended_at",
    )


def review_summary(rolled: DataFrame, events: DataFrame) -> DataFrame:
    r = rolled.filter(F.col("pipeline") == "advisory_review")
    per_run = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("groups"),
        _count_result("reviewed").alias("reviewed"),
        _count_result("failed").alias("failed"),
        F.sort_array(F.collect_set(F.substring_index("target_key", "::", 1))).alias("repositories"),
    )
    ev = distinct_events(events).filter(F.col("pipeline") == "advisory_review")
    per_event = ev.groupBy("run_id").agg(
        F.sum(F.when(F.col("stage") == "select", F.try_element_at("metadata", F.lit("alert_count")).try_cast("long"))).alias("alerts_fetched"),
        _mean_model_seconds(F.when(F.col("stage") == "model_call", F.try_element_at("metadata", F.lit("latency_ms")))).alias("mean_model_seconds"),
    )
    out = per_run.join(per_event, "run_id", "left")
    return out.select(
        "run_id", "groups", F.coalesce("alerts_fetched", F.lit(0)).cast("long").alias("alerts_fetched"),
        "reviewed", "failed", "repositories", "mean_model_seconds",
        F.when(F.col("failed") == 0, F.lit("success")).otherwise(F.lit("partial")).alias("status"),
    )


def research_summary(rolled: DataFrame, events: DataFrame) -> DataFrame:
    r = rolled.filter(F.col("pipeline") == "page_research")
    per_run = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        _count_result("alerted").alias("alerts"),
        _count_result("failed", "incomplete").alias("failures"),
    )
    ev = distinct_events(events).filter(F.col("pipeline") == "page_research")
    per_event = ev.groupBy("run_id").agg(
        F.count_if(F.col("stage") == "model_call").cast("long").alias("model_calls"),
        _mean_model_seconds(F.when(F.col("stage") == "model_call", F.try_element_at("metadata", F.lit("latency_ms")))).alias("mean_model_seconds"),
        F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(), F.struct("event_at", "event_id", "error")))).alias("_errors"),
    )
    out = per_run.join(per_event, "run_id", "left")
    status = (
        F.when((F.col("failures") == F.col("items")) & (F.col("items") > 0), F.lit("failed"))
        .when(F.col("failures") > 0, F.lit("partial"))
        .otherwise(F.lit("completed"))
    )
    return out.select(
        "run_id", "items", F.coalesce("model_calls", F.lit(0)).cast("long").alias("model_calls"), "alerts", "failures",
        "mean_model_seconds",
        F.coalesce(F.transform("_errors", lambda e: e["error"]), F.array().cast("array<string>")).alias("errors"),
        status.alias("status"),
    )


def reminder_summary(rolled: DataFrame) -> DataFrame:
    r = rolled.filter(F.col("pipeline") == "page_reminder")
    agg = r.groupBy("run_id").agg(
        F.count_if(F.col("result") != "no_rule").cast("long").alias("processed"),
        _count_result("sent").alias("sent"),
        _count_result("skipped", "not_due", "no_rule").alias("skipped"),
        _count_result("failed", "incomplete").alias("failed"),
    )
    return agg.withColumn(
        "status", F.when(F.col("failed") > 0, F.lit("completed_with_errors")).otherwise(F.lit("completed"))
    )

"""Security-advisory alerts: normalise snapshots, fingerprint, replay the lifecycle,
group for review, attach assessments and work out notifications.

The lifecycle replay is the heart of it. Each repository sync either lists an
alert (it is open, maybe new, changed or reopened) or, when the sync read every
page, closes the open alerts it does not list. Instead of looping over syncs,
every sighting of an alert is one row; windows per alert compare a sighting with
the previous one, and a per-repository window over the syncs tells, for any
sync, which complete sync comes next. Windows are keyed by alert, so a
repository holding a third of all alerts still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import jsontext, jsonv

OPEN = "open"
CLOSED = "closed_pending_reason"
FINGERPRINT_FIELDS = [
    "source_state", "package_name", "ecosystem", "manifest_path", "scope", "relationship",
    "severity", "summary", "cve_id", "ghsa_id", "vulnerable_version_range", "first_patched_version",
]
NORMALIZED_COLUMNS = [
    "sync_id", "alert_id", "repo", "alert_number", "source_state", "package_name", "ecosystem",
    "manifest_path", "scope", "relationship", "severity", "summary", "cve_id", "ghsa_id",
    "vulnerable_version_range", "first_patched_version", "review_group_key",
]
LIFECYCLE_COLUMNS = [
    "alert_id", "repo", "alert_number", "status", "severity", "review_group_key", "source_fingerprint",
    "needs_review", "review_reason", "first_seen_at", "last_seen_open_at", "last_state_change_at",
    "last_synced_at", "resolved_at",
]
# Severity ranks, worst first in meaning: critical > high > medium > low.
SEVERITY_RANK = {"low": 1, "medium": 2, "high": 3, "critical": 4}


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def normalize(alerts: DataFrame) -> DataFrame:
    """Null-safe flat alert records, one per distinct (sync_id, repo, number).

    Copies of a (sync_id, repo, number) row are identical, so which one is kept does not matter.
    """
    flat = alerts.select(
        "sync_id",
        F.concat(F.col("repo"), F.lit("#"), F.col("number").cast("string")).alias("alert_id"),
        "repo",
        F.col("number").alias("alert_number"),
        F.coalesce(_nonempty(F.col("state")), F.lit(OPEN)).alias("source_state"),
        F.col("security_vulnerability.package.name").alias("package_name"),
        F.col("security_vulnerability.package.ecosystem").alias("ecosystem"),
        F.coalesce(_nonempty(F.col("manifest")), F.col("dependency.manifest_path")).alias("manifest_path"),
        F.col("dependency.scope").alias("scope"),
        F.col("dependency.relationship").alias("relationship"),
        F.col("security_advisory.severity").alias("severity"),
        F.col("security_advisory.summary").alias("summary"),
        F.col("security_advisory.cve_id").alias("cve_id"),
        F.col("security_advisory.ghsa_id").alias("ghsa_id"),
        F.col("security_vulnerability.vulnerable_version_range").alias("vulnerable_version_range"),
        F.col("security_vulnerability.first_patched_version.identifier").alias("first_patched_version"),
    ).dropDuplicates(["sync_id", "repo", "alert_number"])
    # de-duplicating after the projection lets the scan prune unused nested fields (long descriptions)
    key = F.concat_ws("::", *[F.coalesce(F.col(c), F.lit("")) for c in ("repo", "ecosystem", "package_name", "manifest_path")])
    return flat.withColumn("review_group_key", key)


def fingerprint(normalized: DataFrame) -> DataFrame:
    """Add ``source_fingerprint``: SHA-256 of the sorted, ASCII-escaped JSON of the review fields."""
    text = jsontext.object_text({f: F.col(f).cast("string") for f in FINGERPRINT_FIELDS})
    return normalized.withColumn("source_fingerprint", F.sha2(F.encode(text, "UTF-8"), 256))


def ordered_syncs(syncs: DataFrame) -> DataFrame:
    """Syncs that got a response, numbered per repository in (started_at, sync_id) order.

    ``next_complete`` is the first complete sync after this one (its rank, id and start).
    """
    s = syncs.filter(F.col("http_status").isNotNull()).select("sync_id", "repo", "started_at", "complete")
    w = Window.partitionBy("repo").orderBy("started_at", "sync_id")
    s = s.withColumn("rank", F.row_number().over(w))
    after = w.rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("complete"), F.struct(F.col("rank").alias("rank"), F.col("sync_id").alias("sync_id"), F.col("started_at").alias("at")))).over(after)
    return s.withColumn("next_complete", nxt)


def _known(state: DataFrame, synced: DataFrame) -> DataFrame:
    """Stored alerts as sightings before the first sync, which may be closed already."""
    first = F.min(F.struct("rank", "sync_id", F.col("started_at").alias("at")))
    first = synced.filter("complete").groupBy("repo").agg(first.alias("_first"))
    closed = F.struct(F.lit(0).alias("rank"), F.lit(None).cast("long").alias("sync_id"), F.col("resolved_at").alias("at"))
    return state.join(first, "repo", "left").select(
        *[c for c in NORMALIZED_COLUMNS if c != "sync_id"],
        "source_fingerprint",
        F.col("repo").alias("_sync_repo"),
        F.col("last_seen_open_at").alias("t"),
        F.lit(0).alias("rank"),
        F.when(F.col("status") == OPEN, F.col("_first")).otherwise(closed).alias("next_complete"),
        F.struct(F.col("review_reason").alias("reason"), F.col("last_state_change_at").alias("t")).alias("known_change"),
        F.col("first_seen_at").alias("known_since"),
    )


def sightings(fingerprinted: DataFrame, synced: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every (alert, sync) sighting with the lifecycle effect of that sync on the alert.

    ``state`` has the ``lifecycle`` rows that earlier syncs left; each is a sighting of rank 0.
    """
    seen = fingerprinted.join(
        synced.select("sync_id", F.col("repo").alias("_sync_repo"), "started_at", "rank", "next_complete"),
        "sync_id",
    ).withColumnRenamed("started_at", "t")
    change, since = F.lit(None), F.col("t")
    if state is not None:
        seen = seen.unionByName(_known(state, synced), allowMissingColumns=True)
        change, since = F.col("known_change"), F.coalesce("known_since", "t")
    w = Window.partitionBy("alert_id").orderBy("rank")
    prev_fp = F.lag("source_fingerprint").over(w)
    prev_next_complete = F.lag("next_complete").over(w)
    first = F.lag("rank").over(w).isNull()
    closed_before = prev_next_complete.isNotNull() & (prev_next_complete["rank"] < F.col("rank"))
    reason = (
        F.when(F.col("rank") == 0, F.lit(None))
        .when(first, F.lit("new_alert"))
        .when(prev_fp != F.col("source_fingerprint"), F.lit("alert_changed"))
        .when(closed_before, F.lit("reopened_or_seen_open_again"))
    )
    seen = seen.withColumn("reason", reason).withColumn("opens", (F.col("rank") > 0) & (first | closed_before))
    seen = seen.withColumn("changes", F.coalesce(prev_fp != F.col("source_fingerprint"), F.lit(False)))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = seen.withColumn(
        "last_change", F.last(F.when(F.col("reason").isNotNull(), F.struct(F.col("reason").alias("reason"), F.col("t").alias("t"))).otherwise(change), ignorenulls=True).over(upto)
    )
    seen = seen.withColumn("first_seen_at", F.min(since).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    seen = seen.withColumn("next_seen_rank", F.lead("rank").over(w))
    # the complete sync that closes the alert after this sighting, if one comes before the next sighting
    closes = F.col("next_complete").isNotNull() & (F.col("next_seen_rank").isNull() | (F.col("next_complete.rank") < F.col("next_seen_rank")))
    return seen.withColumn("closed_by", F.when(closes, F.col("next_complete")))


def lifecycle(seen: DataFrame) -> DataFrame:
    """The final lifecycle row per alert, with all normalised attributes."""
    w = Window.partitionBy("alert_id").orderBy(F.col("rank").desc())
    last = seen.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    closed = F.col("closed_by").isNotNull()
    return last.select(
        *[c for c in NORMALIZED_COLUMNS if c not in ("sync_id",)],
        "source_fingerprint",
        F.when(closed, F.lit(CLOSED)).otherwise(F.lit(OPEN)).alias("status"),
        F.lit(True).alias("needs_review"),
        F.col("last_change.reason").alias("review_reason"),
        "first_seen_at",
        F.col("t").alias("last_seen_open_at"),
        F.when(closed, F.col("closed_by.at")).otherwise(F.col("last_change.t")).alias("last_state_change_at"),
        F.when(closed, F.col("closed_by.at")).otherwise(F.col("t")).alias("last_synced_at"),
        F.when(closed, F.col("closed_by.at")).alias("resolved_at"),
    )


def daily_changes(seen: DataFrame, synced: DataFrame) -> DataFrame:
    """Alerts that each day's syncs of a repository opened, changed and closed; 0 for days with syncs but without news."""
    day = lambda at: F.to_date(at).alias("day")
    counts = lambda **c: [F.lit(0).alias(n) if n not in c else c[n].cast("int").alias(n) for n in ("opened", "changed", "closed")]
    events = synced.select(day("started_at"), "repo", *counts())
    events = events.union(seen.filter("opens or changes").select(day("t"), F.col("_sync_repo"), *counts(opened=F.col("opens"), changed=F.col("changes"))))
    closed = seen.filter("closed_by.rank > 0").select(day("closed_by.at"), "_sync_repo", *counts(closed=F.lit(True)))
    return events.union(closed).groupBy("day", "repo").agg(*[F.sum(n).alias(n) for n in ("opened", "changed", "closed")])


def sync_summary(seen: DataFrame, synced: DataFrame, normalized: DataFrame) -> DataFrame:
    """Alerts received and alerts closed by each sync that got a response."""
    received = normalized.groupBy("sync_id").agg(F.countDistinct("alert_id").alias("received"))
    closed = seen.filter(F.col("closed_by").isNotNull()).groupBy(F.col("closed_by.sync_id").alias("sync_id")).agg(
        F.count(F.lit(1)).alias("closed")
    )
    return (
        synced.join(received, "sync_id", "left")
        .join(closed, "sync_id", "left")
        .select(
            "sync_id", "repo", "started_at", "complete",
            F.coalesce("received", F.lit(0)).cast("long").alias("received"),
            F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        )
    )


def unfixed_counts(alerts: DataFrame, syncs: DataFrame) -> DataFrame:
    """Per repository, not-fixed alerts in its latest complete sync (dismissed and null states count)."""
    complete = syncs.filter("complete").select("sync_id", "repo", "started_at")
    w = Window.partitionBy("repo").orderBy(F.col("started_at").desc(), F.col("sync_id").desc())
    latest = complete.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("sync_id", "repo")
    counts = (
        alerts.join(latest.select("sync_id"), "sync_id", "left_semi")
        .filter(~F.coalesce(F.col("state") == "fixed", F.lit(False)))
        .groupBy("sync_id")
        .agg(F.countDistinct("number").alias("unfixed"))
    )
    out = latest.join(counts, "sync_id", "left").select("repo", "sync_id", F.coalesce("unfixed", F.lit(0)).cast("long").alias("unfixed"))
    return out.withColumn("alert", F.col("unfixed") > 0)


def _severity_rank(c: Column) -> Column:
    m = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.lower(F.trim(c)))


def review_groups(life: DataFrame, limit: int | None = 25) -> DataFrame:
    """The first ``limit`` groups (None: all) of open alerts needing review, by repository, package and ecosystem."""
    todo = life.filter((F.col("status") == OPEN) & F.col("needs_review"))
    ranked = F.struct(_severity_rank(F.col("severity")).alias("r"), F.lower(F.trim(F.col("severity"))).alias("s"))
    groups = todo.groupBy("repo", "package_name", "ecosystem").agg(
        F.min("alert_number").alias("min_alert_number"),
        F.min("severity").alias("severity"),
        F.max(F.when(ranked["r"].isNotNull(), ranked))["s"].alias("worst_severity"),
        F.count(F.lit(1)).alias("alert_count"),
        F.sort_array(F.collect_list(F.struct("alert_number", "alert_id", "manifest_path"))).alias("_alerts"),
    )
    by = [F.col(c).asc_nulls_last() for c in ("min_alert_number", "repo", "package_name", "ecosystem")]
    top = groups if limit is None else groups.orderBy(*by).limit(limit)
    return top.select(
        "repo", "package_name", "ecosystem", "min_alert_number", "severity", "worst_severity", "alert_count",
        F.transform("_alerts", lambda a: a["alert_id"]).alias("alert_ids"),
        F.transform("_alerts", lambda a: a["alert_number"]).alias("alert_numbers"),
        F.transform("_alerts", lambda a: a["manifest_path"]).alias("manifest_paths"),
    )


def review_requests(groups: DataFrame) -> DataFrame:
    """One nested review request per group, alert ids zipped with numbers and manifests."""
    alerts = F.transform(
        F.arrays_zip("alert_ids", "alert_numbers", "manifest_paths"),
        lambda z: F.struct(
            z["alert_ids"].alias("alert_id"), z["alert_numbers"].alias("alert_number"), z["manifest_paths"].alias("manifest_path")
        ),
    )
    request = F.struct("repo", "package_name", "ecosystem", "severity", "worst_severity", alerts.alias("alerts"))
    return groups.select("repo", "package_name", "ecosystem", request.alias("request")).withColumn(
        "request_json", F.to_json("request")
    )


def latest_assessment(life: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each tracked alert's newest review with severity, risk and summary defaults."""
    w = Window.partitionBy("alert_id").orderBy(F.col("reviewed_at").desc(), F.col("review_id").desc())
    newest = reviews.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    from_json = F.try_variant_get(jsonv.parsed(F.col("assessment")), "$.severity", "string")
    out = newest.join(life.select("alert_id"), "alert_id", "left_semi")
    return out.select(
        "alert_id", "review_id", "reviewed_at", "recommendation",
        F.coalesce(from_json, F.col("priority")).alias("severity"),
        F.coalesce("breaking_change_risk", F.lit("low")).alias("breaking_change_risk"),
        F.coalesce("risk_summary", F.lit("")).alias("risk_summary"),
        "suggested_version",
    )


def successful_deliveries(deliveries: DataFrame, subject_kind: str, message_types: list[str] | None = None) -> DataFrame:
    """Each message's earliest attempt that got status 200 with the body ``ok``."""
    ok = deliveries.filter(
        (F.col("subject_kind") == subject_kind) & (F.col("http_status") == 200) & (F.col("response_body") == "ok")
    )
    if message_types:
        ok = ok.filter(F.col("message_type").isin(*message_types))
    w = Window.partitionBy("message_id").orderBy("attempted_at", "delivery_id")
    return ok.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def notification_state(life: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fold successful advisory deliveries, in time order, into each alert's notification state.

    A ``new`` message sets both times and zeroes the count; a ``reminder`` moves
    the last-message time and adds one. So the state is: the last ``new``
    message's time, the last message's time, and the reminders after that ``new``.
    """
    ok = successful_deliveries(deliveries, "advisory", ["new", "reminder"]).select(
        F.col("subject_key").alias("alert_id"), "message_type", "attempted_at", "delivery_id"
    )
    at = F.struct("attempted_at", "delivery_id")
    w = Window.partitionBy("alert_id")
    ok = ok.withColumn("_last_new", F.max(F.when(F.col("message_type") == "new", at)).over(w))
    state = ok.groupBy("alert_id").agg(
        F.max("_last_new.attempted_at").alias("notified_at"),
        F.max("attempted_at").alias("last_message_at"),
        F.count_if((F.col("message_type") == "reminder") & (F.col("_last_new").isNull() | (at > F.col("_last_new")))).alias("reminder_count"),
    )
    return life.select("alert_id").join(state, "alert_id", "left").select(
        "alert_id", "notified_at", "last_message_at", F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminder_count")
    )


def notifications_due(life: DataFrame, assessed: DataFrame, state: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Open reviewed alerts due a first message, or a reminder when the last was over ``hours`` ago."""
    cutoff = as_of - F.make_dt_interval(F.lit(0), F.lit(hours))
    rows = (
        life.filter(F.col("status") == OPEN)
        .select("alert_id", "repo", "alert_number")
        .join(assessed.select("alert_id", "severity", "recommendation"), "alert_id")
        .join(state, "alert_id", "left")
    )
    kind = F.when(F.col("notified_at").isNull(), F.lit("new")).when(F.col("last_message_at") < cutoff, F.lit("reminder"))
    rows = rows.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    number = F.when(F.col("kind") == "new", F.lit(0)).otherwise(F.coalesce("reminder_count", F.lit(0)) + 1)
    return rows.select("alert_id", "repo", "alert_number", "kind", number.cast("int").alias("reminder_number"), "severity", "recommendation")


def apply_reviews(life: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clear review flags where a review came at or after the alert's last state change."""
    fresh = reviews.join(life.select("alert_id", "last_state_change_at"), "alert_id").filter(
        F.col("reviewed_at") >= F.col("last_state_change_at")
    )
    newest = fresh.groupBy("alert_id").agg(
        F.max_by(F.struct("reviewed_at", "recommendation"), F.struct("reviewed_at", "review_id")).alias("_latest")
    )
    out = life.join(newest, "alert_id", "left")
    applied = F.col("_latest").isNotNull()
    return out.select(
        "alert_id",
        F.when(applied, F.lit(False)).otherwise(F.col("needs_review")).alias("needs_review"),
        F.coalesce("review_reason", F.lit("manual_recheck")).alias("review_reason"),
        F.col("_latest.reviewed_at").alias("last_researched_at"),
        F.col("_latest.recommendation").alias("latest_recommendation"),
    )


def outbox_settlement(deliveries: DataFrame) -> DataFrame:
    """Per message: attempts, delivered flag, first delivery and the effective last status.

    A 200 only counts when the body is exactly ``ok``; any other 200 body counts as 400.
    """
    status = F.col("http_status")
    effective = (
        F.when(status.isNull(), F.lit(None).cast("int"))
        .when((status == 200) & (F.col("response_body") == "ok"), F.lit(200))
        .when(status == 200, F.lit(400))
        .otherwise(status)
    )
    d = deliveries.withColumn("effective", effective)
    latest = F.max_by(
        F.struct("subject_kind", "subject_key", "message_type", "effective"), F.struct("attempted_at", "delivery_id")
    )
    agg = d.groupBy("message_id").agg(
        F.count(status).alias("attempts"),
        F.coalesce(F.max(F.col("effective") == 200), F.lit(False)).alias("delivered"),
        F.min(F.when(F.col("effective") == 200, F.col("attempted_at"))).alias("first_delivered_at"),
        latest.alias("_last"),
    )
    return agg.select(
        "message_id",
        F.col("_last.subject_kind").alias("subject_kind"),
        F.col("_last.subject_key").alias("subject_key"),
        F.col("_last.message_type").alias("message_type"),
        "attempts", "delivered", "first_delivered_at",
        F.col("_last.effective").alias("last_status"),
    )


def align_results(groups: DataFrame) -> DataFrame:
    """Match each group's model results to its alerts by manifest path.

    ``groups`` holds ``alert_ids`` and ``manifest_paths`` (alert-number order)
    and ``results`` (array of structs with ``manifest_path``). The last result
    for a path wins. More results than paths fails the whole group. A single
    result for several paths is copied to the uncovered ones. Any other path
    without a result fails the group from that position on; alerts before
    the first miss keep their results.
    """
    results = F.coalesce(F.col("results"), F.array())
    n_paths, n_results = F.size("manifest_paths"), F.size(results)
    fallback = F.when((n_results < n_paths) & (n_results == 1), F.get(results, 0))
    pairs = F.arrays_zip(F.col("alert_ids").alias("alert_id"), F.col("manifest_paths").alias("manifest_path"))
    staged = groups.select("*", F.posexplode(pairs).alias("position", "pair"))
    direct = F.try_element_at(F.filter(results, lambda r: r["manifest_path"] == F.col("pair.manifest_path")), F.lit(-1))
    staged = staged.withColumn("_direct", direct).withColumn("_matched", F.coalesce(F.col("_direct"), fallback))
    keys = [c for c in groups.columns if c not in ("results",)]
    first_miss = F.min(F.when(F.col("_matched").isNull(), F.col("position"))).over(Window.partitionBy("request_id"))
    staged = staged.withColumn("_first_miss", first_miss)
    overshoot = n_results > n_paths
    status = (
        F.when(overshoot, F.lit("failed_overshoot"))
        .when(F.col("_direct").isNotNull(), F.lit("matched"))
        .when(F.col("_matched").isNotNull() & (F.col("_first_miss").isNull() | (F.col("position") < F.col("_first_miss"))), F.lit("fallback"))
        .when(F.col("_matched").isNotNull(), F.lit("after_failure"))
        .otherwise(F.lit("unmatched"))
    )
    saved = ~overshoot & F.col("_matched").isNotNull() & (F.col("_first_miss").isNull() | (F.col("position") < F.col("_first_miss")))
    return staged.select(
        *[c for c in keys if c not in ("alert_ids", "manifest_paths")],
        F.col("pair.alert_id").alias("alert_id"), F.col("pair.manifest_path").alias("manifest_path"), "position",
        status.alias("status"), saved.alias("saved"),
        F.when(saved, F.col("_matched")).alias("result"),
    )

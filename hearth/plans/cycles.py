"""End-to-end review, notification and fetch cycles, with injected model, sender and transport.

Each cycle chains the operators the way a scheduled run would: pick work,
call the model, validate and align replies, save results, deliver messages
and fold the deliveries back into state. The defaults are offline stand-ins
(rule-based reviewers, an accepting sender, a replaying transport) so a cycle
runs on the stored tables alone; production runs pass real clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hearth.operators import advisory, delivery, enrich, fetch, pages
from hearth.operators.messages_render import feed_digest_message, page_alert_message, page_reminder_message
from hearth.operators.sequence import Cumulative, cumulative, join_keeping_nulls
from hearth.plans import advisory as advisory_jobs
from hearth.plans import feeds as feed_jobs
from hearth.plans import pages as page_jobs
from hearth.plans.common import Run, as_of_ts
from hearth.sinks.growing import append_new
from hearth.sinks.versions import StoredTable, table_path
from hearth.sinks.writers import message_id
from hearth.sources.tables import read_table

ADVISORY_PROMPT = "Review these security alerts of one package and answer with one JSON result per manifest path."
PAGE_PROMPT = "Decide whether this page shows its desired state and answer with one JSON verdict."
CHANNELS = {"advisory": "#sec-alerts", "page": "#page-watch", "device": "#iot", "feed": "#feeds"}


def _delivery_log(spark: SparkSession, base: str) -> DataFrame:
    """Every attempt so far: the landed ones and those of earlier cycles."""
    landed = read_table(spark, base, "deliveries")
    try:
        return landed.unionByName(spark.read.parquet(table_path(spark, "deliveries", base)), allowMissingColumns=True)
    except AnalysisException:  # no cycle has sent anything yet
        return landed


def _deliver(run: Run, base: str, messages: DataFrame, log: DataFrame, sender: delivery.Sender) -> tuple[DataFrame, DataFrame]:
    """Send what the log does not have as delivered. Returns the new attempts, which later cycles find, and the log with them."""
    attempts = delivery.deliver(messages, log, sender, as_of_ts()).withColumn("delivery_id", F.xxhash64("message_id", "attempted_at"))
    attempts = run.publish(attempts, "deliveries")
    append_new(attempts, table_path(run.spark, "deliveries", base), ["delivery_id"])
    return attempts, log.unionByName(attempts, allowMissingColumns=True)


def _messages(rows: DataFrame, job: str, subject_kind: str, subject_key: str, message_type, text, id_parts) -> DataFrame:
    kind = F.lit(message_type) if isinstance(message_type, str) else message_type
    return rows.select(
        message_id(F.lit(job), *id_parts).alias("message_id"),
        F.lit(CHANNELS[subject_kind]).alias("channel"),
        F.lit(subject_kind).alias("subject_kind"),
        F.col(subject_key).cast("string").alias("subject_key"),
        kind.alias("message_type"),
        text.alias("text"),
    )


# ------------------------------------------------------------------ advisory


def _advisory_requests(life: DataFrame, limit: int | None) -> DataFrame:
    group = ["repo", "package_name", "ecosystem"]
    groups = advisory.review_groups(life, limit)
    patched = life.groupBy(*group).agg(F.max("first_patched_version").alias("first_patched_version"))
    reqs = join_keeping_nulls(advisory.review_requests(groups), patched, group, "left")
    payload = F.to_json(F.struct(F.col("request.*"), "first_patched_version"))
    key = F.concat_ws("::", *[F.coalesce(F.col(c), F.lit("")) for c in ("repo", "ecosystem", "package_name")])
    return join_keeping_nulls(groups, reqs.select(*group, payload.alias("payload")), group).withColumn("request_id", key)


def advisory_review_cycle(spark: SparkSession, base: str, client: enrich.ModelClient | None = None, limit: int = 25) -> DataFrame:
    """Select groups, ask the model once per group, align results to alerts, save and summarise."""
    run = Run(spark, "advisory_review_cycle")
    client = client or enrich.AdvisoryRuleReviewer()
    life = run.publish(advisory_jobs._lifecycle(spark, base), "alert_lifecycle")
    requests = run.publish(_advisory_requests(life, limit), "requests")
    replies = run.publish(enrich.validate_replies(enrich.call_model(requests, ADVISORY_PROMPT, client),
                                                  enrich.ADVISORY_RESULT_SCHEMA, enrich.ADVISORY_RESULT_DDL), "replies")
    groups = requests.join(replies.select("request_id", "error", "latency_ms", F.col("result.results").alias("results")), "request_id")
    aligned = run.publish(advisory.align_results(groups.select("request_id", "repo", "alert_ids", "manifest_paths", "results", "error", "latency_ms")), "aligned")
    at = as_of_ts()
    new_reviews = aligned.filter("saved").select(
        F.xxhash64("request_id", "alert_id", at).alias("review_id"), "alert_id", "manifest_path",
        F.col("result.recommendation").alias("recommendation"), F.col("result.priority").alias("priority"),
        F.col("result.confidence").alias("confidence"), F.col("result.breaking_change_risk").alias("breaking_change_risk"),
        F.col("result.risk_summary").alias("risk_summary"), F.col("result.suggested_version").alias("suggested_version"),
        F.to_json("result").alias("assessment"), at.alias("reviewed_at"), F.lit(client.model).alias("model"), "latency_ms",
    )
    new_reviews.write.parquet(f"{run.path}/review_history")
    history = read_table(spark, base, "advisory_reviews").unionByName(spark.read.parquet(f"{run.path}/review_history"), allowMissingColumns=True)
    advisory.apply_reviews(life, history).write.parquet(f"{run.path}/alert_lifecycle_reviewed")
    summary = aligned.agg(
        F.countDistinct("request_id").alias("groups"),
        F.count(F.lit(1)).alias("alerts_fetched"),
        F.count_if("saved").alias("reviewed"),
        F.count_if(~F.col("saved")).alias("failed"),
        F.sort_array(F.collect_set("repo")).alias("repositories"),
        F.round(F.avg(F.col("latency_ms") / 1000), 2).alias("mean_model_seconds"),
    ).withColumn("status", F.when(F.col("failed") == 0, F.lit("success")).otherwise(F.lit("partial")))
    summary.write.parquet(f"{run.path}/run_summary")
    return aligned.select("request_id", "alert_id", "manifest_path", "position", "status", "saved")


def advisory_review_align(spark: SparkSession, base: str) -> DataFrame:
    """Align stored per-manifest results to their alerts, one model call per repository and review time."""
    reviews = read_table(spark, base, "advisory_reviews")
    r = reviews.withColumn("repo", F.substring_index("alert_id", "#", 1)).withColumn(
        "number", F.substring_index("alert_id", "#", -1).try_cast("int")
    )
    call = ["repo", "reviewed_at", "model"]
    grouped = r.groupBy(*call).agg(
        F.sort_array(F.collect_set(F.struct("number", "alert_id", "manifest_path"))).alias("_alerts"),
        F.sort_array(F.collect_list(F.struct("review_id", "manifest_path", "recommendation", "priority"))).alias("_results"),
    )
    groups = grouped.select(
        F.concat_ws("|", "repo", F.col("reviewed_at").cast("string"), "model").alias("request_id"), "repo",
        F.transform("_alerts", lambda a: a["alert_id"]).alias("alert_ids"),
        F.transform("_alerts", lambda a: a["manifest_path"]).alias("manifest_paths"),
        F.transform("_results", lambda x: F.struct(x["manifest_path"].alias("manifest_path"), x["review_id"].alias("review_id"),
                                                    x["recommendation"].alias("recommendation"))).alias("results"),
    )
    aligned = advisory.align_results(groups)
    return aligned.select("request_id", "alert_id", "manifest_path", "position", "status", "saved",
                          F.col("result.review_id").alias("review_id"), F.col("result.recommendation").alias("recommendation"))


def advisory_notification_cycle(spark: SparkSession, base: str, sender: delivery.Sender | None = None) -> DataFrame:
    """Send due advisory messages, record deliveries, fold them into notification state, summarise."""
    run = Run(spark, "advisory_notification_cycle")
    sender = sender or delivery.RecordingSender()
    due = advisory_jobs.due_messages(spark, base, run)
    msgs = _messages(due, "advisory_notifications_due", "advisory", "alert_id", F.col("kind"), F.col("message"),
                     ["alert_id", "kind", "reminder_number"])
    attempts, new_log = _deliver(run, base, msgs, _delivery_log(spark, base), sender)
    life = spark.read.parquet(f"{run.path}/alert_lifecycle")
    state = run.publish(advisory.notification_state(life, new_log), "notification_state")
    summary = attempts.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if((F.col("http_status") == 200) & (F.col("response_body") == "ok")).alias("delivered"),
    )
    summary.write.parquet(f"{run.path}/run_summary")
    return state


# ------------------------------------------------------------------ pages


def page_review_cycle(spark: SparkSession, base: str, client: enrich.ModelClient | None = None,
                      sender: delivery.Sender | None = None, k: int = 25) -> DataFrame:
    """Claim the next requests, review each page with the model, alert, settle the backlog and update page state."""
    run = Run(spark, "page_review_cycle")
    client = client or enrich.PageRuleReviewer()
    sender = sender or delivery.RecordingSender()
    crawl, decided = page_jobs._decisions(spark, base, run)
    reviews = read_table(spark, base, "page_reviews")
    queue = run.publish(pages.review_queue(decided, reviews), "queue")
    log = StoredTable(spark, "page_review_attempts", base)
    claimed = run.publish(pages.backlog_topk(pages.workable(queue, log.current(), as_of_ts()), as_of_ts(), k), "claimed")
    requests = pages.review_requests(claimed, crawl.content, crawl.hits, crawl.targets)
    replies = run.publish(enrich.validate_replies(enrich.call_model(requests, PAGE_PROMPT, client),
                                                  enrich.PAGE_VERDICT_SCHEMA, enrich.PAGE_VERDICT_DDL), "replies")
    at = as_of_ts()
    verdicts = replies.join(claimed.select(F.col("request_id").cast("string"), "page_key"), "request_id").filter(F.col("error").isNull()).select(
        F.xxhash64("request_id", at).alias("review_id"), "page_key", F.col("request_id").cast("long").alias("fetch_id"), at.alias("reviewed_at"),
        F.col("result.desired_state_found").alias("desired_state_found"), F.col("result.confidence").alias("confidence"),
        F.col("result.summary").alias("summary"), F.col("result.reasoning").alias("reasoning"),
        F.col("result.recommended_action").alias("recommended_action"), F.col("result.page_status").alias("result_page_status"),
        F.col("result.event_type").alias("result_event_type"), "latency_ms",
    )
    verdicts = run.publish(verdicts, "verdicts")
    decided_verdicts = pages.review_decisions(pages.review_checks(verdicts, read_table(spark, base, "page_fetches", ["fetch_id", "page_key"])))
    alerts = decided_verdicts.filter("alert")
    msgs = _messages(alerts, "page_review_decide", "page", "page_key", "alert", page_alert_message(alerts), ["review_id"])
    sent, _ = _deliver(run, base, msgs, _delivery_log(spark, base), sender)
    attempts = replies.join(claimed.select(F.col("request_id").cast("string"), "page_key"), "request_id").select(
        F.col("request_id").cast("long").alias("request_id"), "page_key", at.alias("attempted_at"),
        F.col("error").isNull().alias("ok"), "error",
    )
    # the next run finds these attempts and leaves out requests that are done, waiting or out of attempts
    attempts = log.append(run.publish(attempts, "attempts"), ["request_id", "attempted_at"])
    pages.settle_backlog(attempts).write.parquet(f"{run.path}/backlog_settled")
    # so do the verdicts: a page's status follows from those of all runs
    kept = table_path(spark, "page_verdicts", base)
    append_new(verdicts, kept, ["review_id"])
    all_reviews = reviews.unionByName(spark.read.schema(verdicts.schema).parquet(kept).drop("latency_ms"), allowMissingColumns=True)
    timeline = pages.state_timeline(pages.review_decisions(pages.review_checks(all_reviews, read_table(spark, base, "page_fetches", ["fetch_id", "page_key"]))))
    pages.apply_verdicts(timeline, read_table(spark, base, "page_fetches", ["page_key", "requested_at"])).write.parquet(f"{run.path}/page_status")
    delivered = sent.filter((F.col("http_status") == 200) & (F.col("response_body") == "ok")).select("subject_key").distinct().withColumn("_sent", F.lit(True))
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(F.col("alert") & F.col("_sent").isNotNull(), F.lit("alerted"))
        .when(F.col("alert"), F.lit("alert_pending"))
        .otherwise(F.lit("no_alert"))
    )
    result = (
        claimed.select("rank", "request_id", "page_key")
        .join(replies.select(F.col("request_id").cast("long").alias("request_id"), "error"), "request_id", "left")
        .join(decided_verdicts.select(F.col("fetch_id").alias("request_id"), "alert", "event_type", "page_status"), "request_id", "left")
        .join(delivered.withColumnRenamed("subject_key", "page_key"), "page_key", "left")
    )
    return result.select("rank", "request_id", "page_key", "alert", "event_type", "page_status", "error", outcome.alias("outcome"))


def page_reminder_cycle(spark: SparkSession, base: str, sender: delivery.Sender | None = None) -> DataFrame:
    """Send due reminders, record deliveries, fold them into reminder state and summarise the run."""
    run = Run(spark, "page_reminder_cycle")
    sender = sender or delivery.RecordingSender()
    applied, timeline, _ = page_jobs._reminder_inputs(spark, base)
    applied, timeline = run.publish(applied, "page_status"), run.publish(timeline, "page_events")
    log = _delivery_log(spark, base)
    state = pages.reminder_state(applied, timeline, log)
    due = run.publish(pages.reminders_due(applied, page_jobs._targets(spark, base), state, as_of_ts()), "decisions")
    rows = due.filter("due")
    msgs = _messages(rows, "page_reminders_due", "page", "page_key", "desired_reminder", page_reminder_message(rows), ["page_key", "reminder_count"])
    attempts, new_log = _deliver(run, base, msgs, log, sender)
    new_state = run.publish(pages.reminder_state(applied, timeline, new_log), "reminder_state")
    sent = attempts.filter((F.col("http_status") == 200) & (F.col("response_body") == "ok")).select(F.col("subject_key").alias("page_key")).withColumn("_sent", F.lit(True))
    result = F.when(F.col("decision") == "no_rule", F.lit("no_rule")).when(~F.col("due"), F.lit("not_due")).when(
        F.col("_sent").isNotNull(), F.lit("sent")).otherwise(F.lit("failed"))
    outcomes = due.join(sent, "page_key", "left").select("page_key", "decision", result.alias("result"))
    summary = outcomes.agg(
        F.count_if(F.col("result") != "no_rule").alias("processed"),
        F.count_if(F.col("result") == "sent").alias("sent"),
        F.count_if(F.col("result").isin("not_due", "no_rule")).alias("skipped"),
        F.count_if(F.col("result") == "failed").alias("failed"),
    )
    summary.write.parquet(f"{run.path}/run_summary")
    return outcomes.join(new_state, "page_key", "left")


def review_backlog_settle(spark: SparkSession, base: str, policy: str = "backoff") -> DataFrame:
    """Fold recorded research attempts (from the stage log) into backlog rows per request."""
    from hearth.operators import runs

    rolled = runs.rollup(read_table(spark, base, "run_stages")).filter(F.col("pipeline") == "page_research")
    attempts = rolled.select(
        F.col("target_key").alias("page_key"), F.col("ended_at").alias("attempted_at"), "run_id",
        F.coalesce(F.col("result").isin("alerted", "no_alert"), F.lit(False)).alias("ok"),
        F.coalesce(F.try_element_at("errors", F.lit(1)), F.col("result")).alias("error"),
    )
    reviews = read_table(spark, base, "page_reviews", ["page_key", "fetch_id", "reviewed_at", "review_id"]).dropDuplicates(["review_id"])
    # the request an attempt worked on: the page's newest reviewed crawl at that time, null if there is none
    line = attempts.withColumn("review_id", F.lit(None).cast("long")).withColumn("fetch_id", F.lit(None).cast("long")).unionByName(
        reviews.withColumnRenamed("reviewed_at", "attempted_at"), allowMissingColumns=True
    ).withColumn("is_attempt", F.col("run_id").isNotNull())
    walked = cumulative(line, ["page_key"], ["attempted_at", "is_attempt", "review_id", "run_id"], "attempted_at",
                        [Cumulative("request_id", F.col("fetch_id"))], bucket_seconds=86400)
    return pages.settle_backlog(walked.filter("is_attempt").select("request_id", "page_key", "attempted_at", "ok", "error"), policy=policy)


def review_backlog_state(spark: SparkSession, base: str) -> DataFrame:
    """Each review request's state after every cycle; the latest states are the stored backlog of the next one."""
    run = Run(spark, "review_backlog_state")
    states = run.publish(pages.backlog_states(read_table(spark, base, "review_requests"), read_table(spark, base, "review_claims")))
    latest = states.groupBy("request_id").agg(F.max_by(F.struct(*[c for c in states.columns if c != "request_id"]), "attempts").alias("s"))
    StoredTable(spark, "review_backlog", base).replace(latest.select("request_id", "s.*"))
    return states.drop("errors")


def structured_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Model calls over every page review request that is still open and every advisory group needing review."""
    run = Run(spark, "structured_enrich")
    crawl, decided = page_jobs._decisions(spark, base, run)
    queue = pages.review_queue(decided, read_table(spark, base, "page_reviews")).filter("created and closes_at is null")
    page_reqs = pages.review_requests(queue.select("request_id", "page_key"), crawl.content, crawl.hits, crawl.targets)
    page_out = enrich.validate_replies(enrich.call_model(page_reqs, PAGE_PROMPT, enrich.PageRuleReviewer()),
                                       enrich.PAGE_VERDICT_SCHEMA, enrich.PAGE_VERDICT_DDL)
    life = advisory_jobs._lifecycle(spark, base)
    adv_reqs = _advisory_requests(life, None).select("request_id", "payload")
    adv_out = enrich.validate_replies(enrich.call_model(adv_reqs, ADVISORY_PROMPT, enrich.AdvisoryRuleReviewer()),
                                      enrich.ADVISORY_RESULT_SCHEMA, enrich.ADVISORY_RESULT_DDL)
    cols = ["request_id", "model", "reply", "error", "latency_ms"]
    out = page_out.select(F.lit("page").alias("subject_kind"), *cols).unionByName(adv_out.select(F.lit("advisory").alias("subject_kind"), *cols))
    return run.publish(out, "replies")


def conditional_fetch(spark: SparkSession, base: str, transport: fetch.Transport | None = None) -> DataFrame:
    """Fetch every enabled watched page with its stored validators.

    Offline, each page's newest recorded crawl is replayed against the
    validators stored from all earlier crawls.
    """
    transport = transport or fetch.ReplayTransport()
    targets = pages.active_targets(page_jobs._targets(spark, base)).select("page_key", "url")
    crawls = read_table(spark, base, "page_fetches")
    from pyspark.sql import Window

    newest = Window.partitionBy("page_key").orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
    ranked = crawls.withColumn("_rn", F.row_number().over(newest))
    recorded = ranked.filter("_rn = 1").select(
        "page_key", F.col("http_status").alias("recorded_status"), F.col("final_url").alias("recorded_final_url"),
        F.col("etag").alias("recorded_etag"), F.col("last_modified").alias("recorded_last_modified"),
        F.col("html").alias("recorded_html"), F.col("error").alias("recorded_error"),
    )
    earlier = ranked.filter("_rn > 1")
    order = F.struct("requested_at", "fetch_id")
    stored = earlier.groupBy("page_key").agg(
        F.max_by("etag", F.when(F.col("etag").isNotNull(), order)).alias("etag"),
        F.max_by("last_modified", F.when(F.col("last_modified").isNotNull(), order)).alias("last_modified"),
    )
    requests = targets.join(stored, "page_key", "left").join(recorded, "page_key", "left")
    # stored before use: a second action on the result must not fetch again
    return Run(spark, "conditional_fetch").publish(fetch.conditional_fetch(requests, transport, as_of_ts()))


def alert_message_render(spark: SparkSession, base: str) -> DataFrame:
    """Every message a cycle would send now: advisory alerts and reminders, page alerts,
    desired-state reminders and feed digests, each with a deterministic id."""
    log = read_table(spark, base, "deliveries")
    due = advisory_jobs.due_messages(spark, base, Run(spark, "alert_message_render"))
    adv = _messages(due, "advisory_notifications_due", "advisory", "alert_id", F.col("kind"), F.col("message"), ["alert_id", "kind", "reminder_number"])
    decided = page_jobs._decided_reviews(spark, base).filter("alert")
    page_alerts = _messages(decided, "page_review_decide", "page", "page_key", "alert", page_alert_message(decided), ["review_id"])
    applied, timeline, _ = page_jobs._reminder_inputs(spark, base)
    state = pages.reminder_state(applied, timeline, log)
    rem = pages.reminders_due(applied, page_jobs._targets(spark, base), state, as_of_ts()).filter("due")
    reminders = _messages(rem, "page_reminders_due", "page", "page_key", "desired_reminder", page_reminder_message(rem), ["page_key", "reminder_count"])
    from hearth.operators import feeds, payloads

    items = feeds.fresh_feed_items(feeds.rss_items(payloads.usable(feed_jobs._payloads(spark, base), "rss")))
    digests = items.groupBy("payload_id", "feed").agg(F.sort_array(F.collect_list(F.struct("published", "product_alert"))).alias("items"))
    feed_msgs = _messages(digests, "product_feed_alerts", "feed", "feed", "feed_digest", feed_digest_message(digests), ["payload_id"])
    return adv.unionByName(page_alerts).unionByName(reminders).unionByName(feed_msgs)

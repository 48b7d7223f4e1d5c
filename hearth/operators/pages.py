"""Page watch: rules, content extraction, change detection, review backlog and page state.

Per-page replays (which review applied to a crawl, the previous good crawl,
the open review request) are as-of lookups. They are written as cumulative
windows over a per-page timeline that mixes crawls and reviews, computed with
``sequence.cumulative`` so a page crawled far more often than the others is
still spread over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import html as page_html
from hearth.operators.record_rules import Holds, Refers, Unique, broken_rules, one_of
from hearth.operators.sequence import Cumulative, cumulative

PAGE_STATUSES = ("desired", "undesired", "unknown")
CONFIDENCES = ("high", "medium", "low")
ACTIONS = ("alert", "monitor", "no_action")
QUEUED_DECISIONS = ("first_observation", "previous_unknown", "content_changed", "forced_refresh")
FORCED_REFRESH_HOURS = 120
DEFAULT_INTERVAL_MINUTES = 60
DEFAULT_PRIORITY = 100
# An HTTP(S) scheme and a host, after an optional user name. URL parsers refuse hosts such as my_shop.example.
HTTP_URL = r"^(?i:https?)://([^/?#@]*@)?[^/?#:@\s]"
DEFAULT_MAX_ATTEMPTS = 5

TARGET_COLUMNS = [
    "page_key", "url", "enabled", "css_selectors", "include_text_patterns",
    "reminder_interval_minutes", "max_reminders", "valid", "reasons",
]


# ------------------------------------------------------------------ watch rules


def normalize_targets(targets: DataFrame) -> DataFrame:
    """One rule per page_key with defaults applied and reasons for invalid rules."""
    rows = targets.select(
        "page_key", "url", "enabled", "css_selectors", "include_text_patterns",
        "reminder_interval_minutes", "max_reminders", "desired_state_description", "undesired_state_description",
    ).dropDuplicates()
    w = Window.partitionBy("page_key")
    # a key with differing rows keeps one of them, picked by a full ordering so reruns agree
    order = ["url", "enabled", "css_selectors", "include_text_patterns", "reminder_interval_minutes",
             "max_reminders", "desired_state_description", "undesired_state_description"]
    rows = rows.withColumn("_variants", F.count(F.lit(1)).over(w)).withColumn(
        "_rn", F.row_number().over(w.orderBy(*order))
    )
    rows = rows.filter("_rn = 1")
    empty = F.array().cast("array<string>")
    interval = F.coalesce("reminder_interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES))
    cap = F.coalesce("max_reminders", F.lit(0))
    good_url = F.coalesce(F.col("url").rlike(HTTP_URL), F.lit(False))
    reasons = F.filter(
        F.array(
            F.when(~good_url, F.lit("bad_url")),
            F.when(interval < 1, F.lit("bad_interval")),
            F.when(cap < 0, F.lit("bad_cap")),
            F.when(F.col("_variants") > 1, F.lit("duplicate_key")),
        ),
        lambda r: r.isNotNull(),
    )
    out = rows.select(
        "page_key", "url",
        F.coalesce("enabled", F.lit(True)).alias("enabled"),
        F.coalesce("css_selectors", empty).alias("css_selectors"),
        F.coalesce("include_text_patterns", empty).alias("include_text_patterns"),
        interval.cast("int").alias("reminder_interval_minutes"),
        cap.cast("int").alias("max_reminders"),
        reasons.alias("reasons"),
        "desired_state_description", "undesired_state_description",
    )
    return out.withColumn("valid", F.size("reasons") == 0)


def active_targets(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("valid") & F.col("enabled"))


# ------------------------------------------------------------------ content

EXTRACT_SCHEMA = """
    fetch_id long, page_key string, final_url string, selector_hits array<struct<selector: string, texts: array<string>, reason: string>>,
    button_texts array<string>, excerpt string, page_text string
"""
_TEXTS = pa.list_(pa.string())
_EXTRACTED = pa.schema({
    "fetch_id": pa.int64(), "page_key": pa.string(), "final_url": pa.string(),
    "selector_hits": pa.list_(pa.struct({"selector": pa.string(), "texts": _TEXTS, "reason": pa.string()})),
    "button_texts": _TEXTS, "excerpt": pa.string(), "page_text": pa.string(),
})
# An Arrow batch brings thousands of pages. Only this many are held as Python objects, which take many times the memory.
PAGES_AT_ONCE = 100


def _extracted(page: dict) -> dict:
    root = page_html.parse(page["html"])
    text = page_html.page_text(root)
    hits = []
    for sel in sorted(set(page["css_selectors"] or ())):
        texts, reason = page_html.selector_texts(root, sel)
        hits.append({"selector": sel, "texts": texts, "reason": reason})
    return {
        "fetch_id": page["fetch_id"], "page_key": page["page_key"], "final_url": page["final_url"], "selector_hits": hits,
        "button_texts": page_html.button_texts(root), "excerpt": page_html.excerpt(text), "page_text": text,
    }


def _extract_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE).to_pylist()
            yield pa.RecordBatch.from_pylist([_extracted(page) for page in pages], _EXTRACTED)


def extract_content(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Selector texts, button texts, excerpt and whole page text of every fetched body.

    Parsing HTML is the one step that needs Python; it runs on Arrow batches
    with the page's selectors joined on, one pass per body.
    """
    bodies = fetches.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        "fetch_id", "page_key", "final_url", "html"
    )
    rules = targets.select("page_key", "css_selectors")
    joined = bodies.join(rules, "page_key", "left")
    return joined.select("fetch_id", "page_key", "final_url", "html", "css_selectors").mapInArrow(
        _extract_batches, EXTRACT_SCHEMA
    )


def pattern_hits(content: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct watch patterns found anywhere in the page text, ignoring case, sorted."""
    rules = targets.select("page_key", "include_text_patterns")
    joined = content.join(rules, "page_key", "left")
    text = F.lower(F.col("page_text"))
    patterns = F.coalesce("include_text_patterns", F.array().cast("array<string>"))
    hits = F.array_sort(F.array_distinct(F.filter(patterns, lambda p: F.contains(text, F.lower(p)))))
    return joined.select("fetch_id", "page_key", hits.alias("hits"))


def content_hash(content: DataFrame, hits: DataFrame) -> DataFrame:
    """SHA-256 over the meaningful content: final URL, excerpt, pattern hits, selector texts.

    Button texts and fetch time are left out so they never trigger a review.
    """
    pairs = F.array_sort(F.flatten(F.transform(
        "selector_hits", lambda s: F.transform(s["texts"], lambda t: F.struct(s["selector"].alias("selector"), t.alias("text")))
    )))
    canonical = F.struct(
        F.col("final_url").alias("final_url"),
        F.col("excerpt").alias("page_text_excerpt"),
        F.col("hits").alias("pattern_hits"),
        pairs.alias("selector_hits"),
    )
    text = F.to_json(canonical, {"ignoreNullFields": "false"})
    joined = content.join(hits.select("fetch_id", "hits"), "fetch_id")
    return joined.select("fetch_id", "page_key", F.sha2(F.encode(text, "UTF-8"), 256).alias("content_hash"))


# ------------------------------------------------------------------ verdicts


def _status(c: Column) -> Column:
    s = F.lower(F.trim(c))
    return F.when(s.isin(*PAGE_STATUSES), s)


VERDICT_RULES = [
    Holds("status_not_allowed", one_of("lower(trim(result_page_status))", PAGE_STATUSES)),
    Holds("confidence_not_allowed", one_of("confidence", CONFIDENCES)),
    Holds("action_not_allowed", one_of("recommended_action", ACTIONS)),
    Holds("null_verdict", "desired_state_found IS NOT NULL"),
    Unique("duplicate_review_id", ("review_id",)),
    Refers("unknown_fetch", ("fetch_id", "page_key"), "page_fetches"),
]


def review_checks(reviews: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every distinct verdict row with the reasons it breaks allowed values, keys or references."""
    checked = broken_rules(reviews, VERDICT_RULES, {"page_fetches": fetches}).withColumnRenamed("broken", "reasons")
    return checked.withColumn("valid", F.size("reasons") == 0)


def review_decisions(checked: DataFrame) -> DataFrame:
    """Alert flag, event type and normalised page status per usable verdict."""
    ok = checked.filter(~F.array_contains("reasons", "duplicate_review_id")).dropDuplicates(["review_id"])
    alert = F.coalesce(F.col("desired_state_found"), F.lit(False)) | F.coalesce(F.col("recommended_action") == "alert", F.lit(False))
    return ok.select(
        "review_id", "page_key", "fetch_id", "reviewed_at", "confidence", "summary",
        alert.alias("alert"),
        F.coalesce("result_event_type", F.lit("alert")).alias("event_type"),
        _status(F.col("result_page_status")).alias("page_status"),
    )


def state_timeline(decided: DataFrame, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Page state right after each verdict with a page status, replayed in (reviewed_at, review_id) order.

    A verdict that differs from the one before starts a new state; state_changed_at is its review
    time, and desired_since / undesired_since are that time while the status is desired / undesired.
    A page is walked in stretches of time, so one with very many verdicts spreads over tasks.
    """
    keys, order = ["page_key"], ["reviewed_at", "review_id"]
    r = decided.filter(F.col("page_status").isNotNull())
    r = cumulative(r, keys, order, "reviewed_at", [Cumulative("previous_status", F.col("page_status"))], bucket_seconds)
    changed = ~F.col("previous_status").eqNullSafe(F.col("page_status"))
    r = cumulative(r, keys, order, "reviewed_at",
                   [Cumulative("state_changed_at", F.when(changed, F.col("reviewed_at")), include_current=True)], bucket_seconds)
    return r.select(
        "review_id", "page_key", "fetch_id", "reviewed_at", "previous_status",
        F.col("page_status").alias("current_status"),
        "state_changed_at",
        F.when(F.col("page_status") == "desired", F.col("state_changed_at")).alias("desired_since"),
        F.when(F.col("page_status") == "undesired", F.col("state_changed_at")).alias("undesired_since"),
    )


def apply_verdicts(timeline: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each page's current state: its last timeline row, with the first time it was seen."""
    row = F.struct(*[c for c in timeline.columns if c != "page_key"])
    last = timeline.groupBy("page_key").agg(F.max_by(row, F.struct("reviewed_at", "review_id")).alias("_last")).select("page_key", "_last.*")
    first_seen = fetches.groupBy("page_key").agg(F.min("requested_at").alias("first_seen_at"))
    return last.join(first_seen, "page_key", "left").select(
        "page_key", "current_status",
        F.col("fetch_id").alias("reviewed_fetch_id"),
        F.col("reviewed_at").alias("last_reviewed_at"),
        "first_seen_at", "state_changed_at", "desired_since", "undesired_since",
    )


def watch_state(checks: DataFrame, applied: DataFrame, reminders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row for each checked page: its status, checks and reminders.

    A page in its desired state that has changed since awaits reconfirmation.
    """
    summaries = reviews.select("page_key", F.col("reviewed_at").alias("last_reviewed_at"), "review_id", "fetch_id", "summary")
    last = applied.join(summaries.withColumnRenamed("fetch_id", "reviewed_fetch_id"), ["page_key", "last_reviewed_at", "reviewed_fetch_id"], "left")
    summary = last.groupBy("page_key").agg(F.max_by(F.struct("summary"), "review_id")["summary"].alias("last_review_summary"))
    status = F.coalesce("current_status", F.lit("unknown"))
    pages = checks.join(applied, "page_key", "left").join(summary, "page_key", "left").join(reminders, "page_key", "left")
    return pages.select(
        "page_key",
        status.alias("current_status"),
        "last_checked_at",
        F.when(F.col("current_status").isNull(), F.col("first_checked_at")).otherwise(F.col("state_changed_at")).alias("state_changed_at"),
        "desired_since",
        "undesired_since",
        "last_reviewed_at",
        "last_review_summary",
        F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminder_count"),
        "last_reminder_sent_at",
        "pending_fetch_id",
        (F.col("pending_fetch_id").isNotNull() & (status == "desired")).alias("pending_reconfirmation"),
    )


# ------------------------------------------------------------------ change detection


def change_decisions(fetches: DataFrame, targets: DataFrame, hashes: DataFrame, reviews: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Replay crawls and verdicts per page in time order and decide whether each crawl needs review."""
    active = active_targets(targets).select("page_key").withColumn("_active", F.lit(True))
    f = fetches.select("fetch_id", "page_key", "requested_at", "http_status").join(
        hashes.select("fetch_id", "content_hash"), "fetch_id", "left"
    )
    applied = reviews.dropDuplicates(["review_id"]).withColumn("_status", _status(F.col("result_page_status")))
    applied = applied.filter(F.col("_status").isNotNull()).join(
        hashes.select(F.col("fetch_id"), F.col("content_hash").alias("_review_hash")), "fetch_id", "left"
    )
    timeline = f.select(
        "page_key", F.col("requested_at").alias("t"), F.lit(0).alias("kind"), F.col("fetch_id").alias("id"),
        "fetch_id", "requested_at", "http_status", "content_hash",
        F.lit(None).cast("struct<status:string,hash:string>").alias("review"),
    ).unionByName(applied.select(
        "page_key", F.col("reviewed_at").alias("t"), F.lit(1).alias("kind"), F.col("review_id").alias("id"),
        F.lit(None).cast("long").alias("fetch_id"), F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("int").alias("http_status"), F.lit(None).cast("string").alias("content_hash"),
        F.struct(F.col("_status").alias("status"), F.col("_review_hash").alias("hash")).alias("review"),
    ))
    is_fetch = F.col("kind") == 0
    status = F.col("http_status")
    walked = cumulative(
        timeline, ["page_key"], ["t", "kind", "id"], "t",
        [
            Cumulative("_applied", F.col("review"), include_current=True),
            Cumulative("_had_content", F.when(is_fetch & F.col("content_hash").isNotNull(), F.lit(True))),
        ],
        bucket_seconds,
    ).filter(is_fetch)
    had = F.coalesce(F.col("_had_content"), F.lit(False))
    nonfailed = (status == 200) | ((status == 304) & had)
    walked = cumulative(
        walked, ["page_key"], ["t", "kind", "id"], "t",
        [Cumulative("_prev_ok_at", F.when(nonfailed, F.col("requested_at")))],
        bucket_seconds,
    ).join(active, "page_key", "left")
    review = F.col("_applied")
    elapsed = F.unix_micros("requested_at") - F.unix_micros("_prev_ok_at")
    decision = (
        F.when(F.col("_active").isNull(), F.lit("skipped_disabled"))
        .when(status.isNull() | ~status.isin(200, 304) | ((status == 304) & ~had), F.lit("fetch_failed"))
        .when(status == 304, F.lit("not_modified"))
        .when(~had, F.lit("first_observation"))
        .when(review.isNull() | (review["status"] == "unknown"), F.lit("previous_unknown"))
        .when(~F.coalesce(review["hash"] == F.col("content_hash"), F.lit(False)), F.lit("content_changed"))
        .when(elapsed >= FORCED_REFRESH_HOURS * 3_600_000_000, F.lit("forced_refresh"))
        .otherwise(F.lit("content_unchanged"))
    )
    return walked.select(
        "fetch_id", "page_key", "requested_at", "http_status", "content_hash",
        decision.alias("decision"), decision.isin(*QUEUED_DECISIONS).alias("queued"),
    )


def check_state(decided: DataFrame, fetches: DataFrame, reviews: DataFrame) -> DataFrame:
    """One current check row per page from its usable crawls."""
    ok = decided.filter(~F.col("decision").isin("skipped_disabled", "fetch_failed")).join(
        fetches.select("fetch_id", "etag", "last_modified", "final_url"), "fetch_id"
    )
    order = F.struct("requested_at", "fetch_id")
    state = ok.groupBy("page_key").agg(
        F.min("requested_at").alias("first_checked_at"),
        F.max("requested_at").alias("last_checked_at"),
        F.max_by("etag", F.when(F.col("etag").isNotNull(), order)).alias("etag"),
        F.max_by("last_modified", F.when(F.col("last_modified").isNotNull(), order)).alias("last_modified"),
        F.max_by(F.struct("fetch_id", "final_url"), F.when(F.col("http_status") == 200, order)).alias("_content"),
        F.max_by(F.struct("fetch_id", "requested_at"), F.when(F.col("queued"), order)).alias("_queued"),
    )
    valid = reviews.filter(_status(F.col("result_page_status")).isNotNull()).groupBy("page_key").agg(
        F.max("reviewed_at").alias("_last_review")
    )
    state = state.join(valid, "page_key", "left")
    reviewed_since = F.col("_last_review").isNotNull() & (F.col("_last_review") > F.col("_queued.requested_at"))
    return state.select(
        "page_key", "first_checked_at", "last_checked_at", "etag", "last_modified",
        F.col("_content.fetch_id").alias("content_fetch_id"),
        F.col("_content.final_url").alias("final_url"),
        F.when(~reviewed_since, F.col("_queued.fetch_id")).alias("pending_fetch_id"),
    )


# ------------------------------------------------------------------ review backlog


def _open_requests(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Walk each (page, content) group's candidate crawls in order: a crawl opens a new
    request when it is the first or comes after the current request's closing time.

    The walk is a JVM-side ``aggregate`` over the group's sorted candidates, whose
    number grows with reviews rather than with crawls.
    """
    grouped = candidates.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("requested_at", "fetch_id", "closes_at"))).alias("_c")
    )
    start = F.struct(
        F.lit(None).cast("timestamp").alias("close"),
        F.lit(True).alias("first"),
        F.array().cast("array<bigint>").alias("created"),
    )

    def step(acc, c):
        opens = acc["first"] | (acc["close"].isNotNull() & (c["requested_at"] > acc["close"]))
        return F.when(
            opens,
            F.struct(c["closes_at"].alias("close"), F.lit(False).alias("first"), F.array_append(acc["created"], c["fetch_id"]).alias("created")),
        ).otherwise(acc)

    walked = grouped.select(F.explode(F.aggregate("_c", start, step)["created"]).alias("fetch_id"))
    return walked.withColumn("_creator", F.lit(True))


def review_queue(decided: DataFrame, reviews: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Assign every queued crawl to a review request, creating one only when no request for
    the same page and content is still open.

    A request is closed by the first review of its crawl or of any later crawl
    with equal content (``closes_at``, a suffix minimum). A queued crawl can
    only open a request if it is the group's first, comes after a review time,
    or comes after the previous crawl's closing time; only those candidates
    go through the short sequential walk, so its size grows with reviews,
    not with crawls.
    """
    keys = ["page_key", "content_hash"]
    queued = decided.filter("queued").select("fetch_id", "page_key", "requested_at", "content_hash", "decision")
    crawled = decided.filter("http_status = 200").select("fetch_id", "page_key", "requested_at", "content_hash")
    verdicts = reviews.dropDuplicates(["review_id"]).select("fetch_id", "reviewed_at").join(crawled, "fetch_id")
    line = queued.select(*keys, "requested_at", "fetch_id", F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("reviewed_at")).unionByName(
        verdicts.select(*keys, "requested_at", "fetch_id", F.lit(1).alias("kind"), "reviewed_at")
    )
    line = cumulative(line, keys, ["requested_at", "fetch_id", "kind"], "requested_at",
                      [Cumulative("closes_at", F.col("reviewed_at"), agg="min", direction="following", include_current=True)],
                      bucket_seconds)
    q = line.filter("kind = 0").select(*keys, "requested_at", "fetch_id", "closes_at")
    q = cumulative(q, keys, ["requested_at", "fetch_id"], "requested_at",
                   [Cumulative("_prev_close", F.col("closes_at")), Cumulative("_prev_fetch", F.col("fetch_id"))], bucket_seconds)
    # q feeds four later steps; a reliable checkpoint (in spark.checkpoint.dir) computes it once
    q = q.checkpoint()
    dirty = F.col("_prev_fetch").isNull() | (F.col("_prev_close").isNotNull() & (F.col("requested_at") > F.col("_prev_close")))
    # the first queued crawl after each review time
    points = q.select(*keys, F.col("requested_at").alias("t"), F.lit(0).alias("kind"), "fetch_id").unionByName(
        verdicts.select(*keys, F.col("reviewed_at").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("fetch_id"))
    )
    after_review = cumulative(points, keys, ["t", "kind", "fetch_id"], "t",
                              [Cumulative("_next_fetch", F.col("fetch_id"), direction="following")], bucket_seconds)
    after_review = after_review.filter("kind = 1 and _next_fetch is not null").select(*keys, F.col("_next_fetch").alias("fetch_id")).distinct()
    candidates = q.filter(dirty).select(*keys, "fetch_id").unionByName(after_review).distinct()
    candidates = candidates.join(q.select("fetch_id", "requested_at", "closes_at"), "fetch_id")
    creators = _open_requests(candidates, keys)
    q = q.join(creators, "fetch_id", "left")
    q = cumulative(q, keys, ["requested_at", "fetch_id"], "requested_at",
                   [Cumulative("request_id", F.when(F.col("_creator"), F.col("fetch_id")), include_current=True)], bucket_seconds)
    # a joining crawl reports the request it joined, so the reason is the opening crawl's decision
    reasons = queued.select(F.col("fetch_id").alias("request_id"), F.col("decision").alias("request_reason"))
    q = q.join(reasons, "request_id", "left")
    return q.select(
        "fetch_id", "page_key", "request_id",
        F.coalesce("_creator", F.lit(False)).alias("created"),
        "request_reason",
        F.lit(DEFAULT_PRIORITY).alias("priority"),
        F.lit(DEFAULT_MAX_ATTEMPTS).alias("max_attempts"),
        "requested_at", "closes_at",
    )


def backlog_topk(queue: DataFrame, as_of: Column, k: int = 25) -> DataFrame:
    """The next ``k`` open requests at ``as_of``: priority first, then oldest, then lowest id."""
    requests = queue.filter("created").filter(F.col("requested_at") <= as_of)
    open_ = requests.filter(F.col("closes_at").isNull() | (F.col("closes_at") >= as_of))
    top = open_.orderBy(F.col("priority").desc(), F.col("requested_at").asc(), F.col("request_id").asc()).limit(k)
    w = Window.orderBy(F.col("priority").desc(), F.col("requested_at").asc(), F.col("request_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "request_id", "page_key", "requested_at", "priority")


# ------------------------------------------------------------------ reminders


def reminder_state(applied: DataFrame, timeline: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Successful desired-state reminders per page since it last became undesired."""
    from hearth.operators.advisory import successful_deliveries

    sent = successful_deliveries(deliveries, "page", ["desired_reminder"]).select(
        F.col("subject_key").alias("page_key"), "attempted_at"
    )
    reset = timeline.groupBy("page_key").agg(F.max("undesired_since").alias("_reset"))
    pages = applied.select("page_key").join(reset, "page_key", "left")
    counted = pages.join(sent, "page_key", "left").filter(
        F.col("attempted_at").isNull() | F.col("_reset").isNull() | (F.col("attempted_at") > F.col("_reset"))
    )
    agg = counted.groupBy("page_key").agg(
        F.max("attempted_at").alias("last_reminder_sent_at"),
        F.count("attempted_at").alias("reminder_count"),
    )
    return pages.select("page_key").join(agg, "page_key", "left").select(
        "page_key", "last_reminder_sent_at",
        F.when(F.col("last_reminder_sent_at").isNotNull(), F.lit("desired_reminder")).alias("last_message_type"),
        F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminder_count"),
    )


def reminders_due(applied: DataFrame, targets: DataFrame, state: DataFrame, as_of: Column) -> DataFrame:
    """For each page in the desired state: whether a reminder is due at ``as_of``, and why."""
    rules = active_targets(targets).select("page_key", "reminder_interval_minutes", "max_reminders")
    rows = applied.filter(F.col("current_status") == "desired").select("page_key").join(rules, "page_key", "left").join(state, "page_key", "left")
    elapsed_ok = F.unix_micros(as_of) - F.unix_micros("last_reminder_sent_at") >= F.col("reminder_interval_minutes").cast("long") * 60_000_000
    decision = (
        F.when(F.col("reminder_interval_minutes").isNull(), F.lit("no_rule"))
        .when((F.col("max_reminders") > 0) & (F.col("reminder_count") >= F.col("max_reminders")), F.lit("cap_reached"))
        .when(F.col("last_reminder_sent_at").isNull(), F.lit("first_reminder"))
        .when(elapsed_ok, F.lit("reminder_interval_elapsed"))
        .otherwise(F.lit("reminder_not_due"))
    )
    return rows.select(
        "page_key", decision.alias("decision"),
        decision.isin("first_reminder", "reminder_interval_elapsed").alias("due"),
        F.coalesce("reminder_count", F.lit(0)).cast("int").alias("reminder_count"),
    )


# ------------------------------------------------------------------ backlog work


def review_requests(claimed: DataFrame, content: DataFrame, hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Nested review request per claimed item: the page content, its rules and context."""
    rules = targets.select("page_key", "url", "desired_state_description", "undesired_state_description")
    pairs = F.array_sort(F.flatten(F.transform(
        "selector_hits", lambda s: F.transform(s["texts"], lambda t: F.struct(s["selector"].alias("selector"), t.alias("text")))
    )))
    req = (
        claimed.select("request_id", "page_key")
        .join(content.select(F.col("fetch_id").alias("request_id"), "final_url", "excerpt", "button_texts", "selector_hits"), "request_id")
        .join(hits.select(F.col("fetch_id").alias("request_id"), "hits"), "request_id", "left")
        .join(rules, "page_key", "left")
    )
    payload = F.struct(
        "page_key", "url", "final_url", F.col("excerpt").alias("page_text_excerpt"), pairs.alias("selector_hits"),
        F.col("hits").alias("pattern_hits"), "button_texts", "desired_state_description", "undesired_state_description",
    )
    return req.select("request_id", "page_key", F.to_json(payload).alias("payload"))


def workable(queue: DataFrame, attempts: DataFrame | None, as_of: Column) -> DataFrame:
    """The queued crawls whose request may be worked on at ``as_of``, given all attempts so far.

    Requests that are completed, out of attempts or waiting for a retry are left out.
    """
    if attempts is None:
        return queue
    held = settle_backlog(attempts).filter((F.col("status") != "pending") | (F.col("available_at") > as_of))
    return queue.join(held, "request_id", "left_anti")


def backlog_states(requests: DataFrame, claims: DataFrame, retry_minutes: int = 15) -> DataFrame:
    """Every state of each review request: as requested, and after each claim that was taken.

    A claim is taken while its request is pending, available and not out of
    attempts; others change nothing. The claims of one request are folded in
    order inside the JVM. ``errors`` lists the request's errors so far.
    """
    order = F.struct("claimed_at", "claim_id", "finished_at", "run_id", "error")
    ordered = claims.dropDuplicates(["claim_id"]).groupBy("request_id").agg(F.sort_array(F.collect_list(order)).alias("claims"))
    state = "struct<attempts:int,run_id:string,status:string,available_at:timestamp,changed_at:timestamp,errors:array<string>>"

    def first(row: Column) -> Column:
        values = [F.lit(0), F.lit(None), F.lit("pending"), row["available_at"], row["requested_at"], F.array()]
        return F.array(F.struct(*values).cast(state))

    def step(states: Column, claim: Column) -> Column:
        now = F.element_at(states, -1)
        taken = (now["status"] == "pending") & (now["available_at"] <= claim["claimed_at"]) & (now["attempts"] < F.col("max_attempts"))
        attempts = now["attempts"] + 1
        status = (
            F.when(claim["finished_at"].isNull(), "in_progress")
            .when(claim["error"].isNull(), "completed")
            .when(attempts >= F.col("max_attempts"), "failed")
            .otherwise("pending")
        )
        retry = claim["finished_at"] + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(retry_minutes))
        after = F.struct(
            attempts, claim["run_id"], status, F.when(status == "pending", retry).otherwise(now["available_at"]),
            F.coalesce(claim["finished_at"], claim["claimed_at"]),
            F.when(claim["error"].isNotNull(), F.array_append(now["errors"], claim["error"])).otherwise(now["errors"]),
        ).cast(state)
        return F.when(taken, F.array_append(states, after)).otherwise(states)

    row = F.struct("available_at", "requested_at")
    folded = requests.join(ordered, "request_id", "left").withColumn(
        "states", F.aggregate(F.coalesce("claims", F.array().cast(ordered.schema["claims"].dataType)), first(row), step)
    )
    return folded.select("request_id", F.inline("states"))


def settle_backlog(attempts: DataFrame, policy: str = "backoff", max_attempts: int = DEFAULT_MAX_ATTEMPTS, retry_minutes: int = 15) -> DataFrame:
    """Fold attempts on claimed requests, in time order, into each request's backlog row.

    ``attempts`` holds request_id, page_key, attempted_at, ok and error. Every
    attempt counts. Success completes the request; a failure appends its error
    and, under the ``live`` policy, marks it ``failed`` and available at once;
    under ``backoff`` it waits ``retry_minutes`` while attempts remain, then fails.
    """
    order = F.struct("attempted_at", "error", "ok")
    agg = attempts.groupBy("request_id", "page_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("ok", "attempted_at"), order).alias("_last"),
        F.sort_array(F.collect_list(F.when(~F.col("ok"), F.struct("attempted_at", F.coalesce("error", F.lit("failed")).alias("error"))))).alias("_errors"),
    )
    ok = F.col("_last.ok")
    last_at = F.col("_last.attempted_at")
    if policy == "live":
        status = F.when(ok, F.lit("completed")).otherwise(F.lit("failed"))
        available = F.when(~ok, last_at)
    else:
        exhausted = F.col("attempts") >= max_attempts
        status = F.when(ok, F.lit("completed")).when(exhausted, F.lit("failed")).otherwise(F.lit("pending"))
        available = F.when(~ok & ~exhausted, last_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(retry_minutes)))
    return agg.select(
        "request_id", "page_key", F.col("attempts").cast("int").alias("attempts"), status.alias("status"),
        F.transform("_errors", lambda e: e["error"]).alias("errors"),
        available.alias("available_at"),
        F.when(ok, last_at).alias("completed_at"),
    )

"""Structured model calls as a batch job, with injected clients.

Each row carries a prompt and a JSON payload. The client runs inside Arrow
batches (``mapInArrow``); its replies are validated in Spark against a
declared JSON schema, and every failure (transport, empty, not JSON, schema)
becomes an error row rather than a failed job. Replies are stored before any
later step uses them, so a retried task never calls the model twice for a
result that was already kept.
"""

from __future__ import annotations

import json
import time
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import jsonv
from hearth.functions.text import strip_ws
from hearth.operators.payloads import STRING, Node, violations

REPLY_SCHEMA = "request_id string, model string, reply string, transport_error string, latency_ms long"
_REPLIES = pa.schema({
    "request_id": pa.string(), "model": pa.string(), "reply": pa.string(), "transport_error": pa.string(), "latency_ms": pa.int64(),
})

# Values that replies may use.
LEVELS = ("critical", "high", "medium", "low")
CONFIDENCES = ("high", "medium", "low")
RECOMMENDATIONS = ("apply_immediately", "apply_with_testing", "defer", "skip")
PAGE_ACTIONS = ("alert", "monitor", "no_action")
PAGE_STATUSES = ("desired", "undesired", "unknown")
OPTIONAL_STRING = Node("string", optional=True)

# Declared shape of a page verdict and of the results about an advisory group.
PAGE_VERDICT_SCHEMA = Node("object", {
    "desired_state_found": Node("boolean"), "confidence": Node("string", allowed=CONFIDENCES), "summary": STRING, "reasoning": STRING,
    "recommended_action": Node("string", allowed=PAGE_ACTIONS), "page_status": Node("string", allowed=PAGE_STATUSES),
    "event_type": STRING,
})
_ADVISORY_RESULT = Node("object", {
    **{name: STRING for name in (
        "alert_id", "manifest_path", "package", "ecosystem", "cve_summary", "usage_in_codebase",
        "breaking_change_rationale", "suggested_pr_description", "risk_summary", "reasoning",
    )},
    **{name: Node("string", allowed=LEVELS) for name in ("severity", "priority", "breaking_change_risk")},
    "confidence": Node("string", allowed=CONFIDENCES), "recommendation": Node("string", allowed=RECOMMENDATIONS),
    "current_version": OPTIONAL_STRING, "suggested_version": OPTIONAL_STRING,
})
ADVISORY_RESULT_SCHEMA = Node("object", {"results": Node("array", each=_ADVISORY_RESULT)})
PAGE_VERDICT_DDL = (
    "desired_state_found boolean, confidence string, summary string, reasoning string, "
    "recommended_action string, page_status string, event_type string"
)
ADVISORY_RESULT_DDL = "results array<struct<" + ", ".join(f"{name} string" for name in _ADVISORY_RESULT.children) + ">>"
#: The models that may answer, and the offline stand-ins for them.
APPROVED_MODELS = ("local-7b", "local-14b")
RULE_REVIEWER = "rule-reviewer"


class ModelClient(Protocol):
    """Anything that answers a batch of (prompt, payload) pairs with reply texts."""

    model: str

    def complete(self, prompts: list[str], payloads: list[str]) -> list[tuple[str | None, str | None]]:
        """One (reply text, transport error) pair per input; exactly one of them is set."""
        ...


class HttpModelClient:
    """Client for a chat-completion endpoint that returns JSON (an approved, self-hosted model)."""

    def __init__(self, url: str, model: str, timeout_seconds: float = 600.0):
        self.url, self.model, self.timeout = url, model, timeout_seconds

    def complete(self, prompts, payloads):
        import urllib.request

        out = []
        for prompt, payload in zip(prompts, payloads):
            body = json.dumps({"model": self.model, "stream": False, "format": "json",
                               "messages": [{"role": "system", "content": prompt}, {"role": "user", "content": payload}]})
            req = urllib.request.Request(self.url, data=body.encode(), headers={"Content-Type": "application/json"})
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    data = json.loads(resp.read().decode())
                out.append((data.get("message", {}).get("content"), None))
            except Exception as exc:  # transport failures become error rows
                out.append((None, f"{type(exc).__name__}: {exc}"))
        return out


class PageRuleReviewer:
    """Offline stand-in for the page reviewer: a page is in its desired state when one of
    its watch patterns was found. Deterministic, for dry runs and tests."""

    model = RULE_REVIEWER

    def complete(self, prompts, payloads):
        out = []
        for payload in payloads:
            req = json.loads(payload)
            found = bool(req.get("pattern_hits"))
            out.append((json.dumps({
                "desired_state_found": found, "confidence": "medium" if found else "low",
                "summary": "watch pattern present" if found else "no watch pattern present",
                "reasoning": "pattern hits: " + ", ".join(req.get("pattern_hits") or []),
                "recommended_action": "alert" if found else "monitor",
                "page_status": "desired" if found else "undesired", "event_type": "state_check",
            }), None))
        return out


class AdvisoryRuleReviewer:
    """Offline stand-in for the advisory reviewer: apply a patched version once it is tested, or else wait for one."""

    model = RULE_REVIEWER

    def complete(self, prompts, payloads):
        out = []
        for payload in payloads:
            req = json.loads(payload)
            patched, worst = req.get("first_patched_version"), req.get("worst_severity")
            level = worst if worst in LEVELS else "low"
            results = [{
                "alert_id": a.get("alert_id") or "", "manifest_path": a.get("manifest_path") or "",
                "package": req.get("package_name") or "", "ecosystem": req.get("ecosystem") or "",
                "cve_summary": "", "usage_in_codebase": "", "breaking_change_rationale": "", "suggested_pr_description": "",
                "risk_summary": "", "reasoning": "a patched version exists" if patched else "no patched version yet",
                "severity": level, "priority": level, "breaking_change_risk": "low", "confidence": "medium",
                "recommendation": "apply_with_testing" if patched else "defer", "suggested_version": patched,
            } for a in req.get("alerts", [])]
            out.append((json.dumps({"results": results}), None))
        return out


# An Arrow batch brings thousands of requests. Only this many are held as Python objects, with their replies.
REQUESTS_AT_ONCE = 100


def _call(client: ModelClient, prompt: str):
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, REQUESTS_AT_ONCE):
                requests = batch.slice(first, REQUESTS_AT_ONCE).to_pydict()
                n = len(requests["payload"])
                start = time.monotonic()
                replies = client.complete([prompt] * n, requests["payload"])
                per_row = int((time.monotonic() - start) * 1000 / n)
                yield pa.RecordBatch.from_pydict({
                    "request_id": requests["request_id"],
                    "model": [client.model] * n,
                    "reply": [r for r, _ in replies],
                    "transport_error": [e for _, e in replies],
                    "latency_ms": [per_row] * n,
                }, _REPLIES)
    return run


def call_model(
    requests: DataFrame, prompt: str, client: ModelClient, approved: tuple[str, ...] = (*APPROVED_MODELS, RULE_REVIEWER)
) -> DataFrame:
    """Send each (request_id, payload) row to the model; one reply row per request. Other than approved models get no data."""
    if client.model not in approved:
        raise ValueError(f"model {client.model!r} is not approved")
    return requests.select(F.col("request_id").cast("string"), "payload").mapInArrow(_call(client, prompt), REPLY_SCHEMA)


RESULT_FIELDS = ["manifest_path", "recommendation", "severity", "priority", "breaking_change_risk", "current_version", "suggested_version"]


def reply_results(calls: DataFrame, approved: tuple[str, ...] = APPROVED_MODELS) -> DataFrame:
    """One row per result of each recorded model call, or one row with the call's first error.

    A single bad result makes the whole reply a ``schema_mismatch``: what a
    model got wrong once is no base for the other manifests.
    """
    parsed = jsonv.materialize(calls, jsonv.parsed(F.col("reply")), "_v")
    parsed = jsonv.materialize(parsed, F.size(violations(F.col("_v"), ADVISORY_RESULT_SCHEMA)), "_bad")
    error = (
        F.when(~F.coalesce(F.col("model").isin(*approved), F.lit(False)), F.lit("model_not_approved"))
        .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("request_failed"))
        .when(F.col("reply").isNull() | (strip_ws(F.col("reply")) == ""), F.lit("empty_reply"))
        .when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(F.col("_bad") > 0, F.lit("schema_mismatch"))
    )
    checked = parsed.withColumn("error", error)
    rows = checked.select("call_id", "error", F.posexplode_outer(F.when(F.col("error").isNull(), jsonv.items(F.col("_v"), "$.results"))).alias("pos", "item"))
    return rows.select(
        "call_id", F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("result_no"),
        *[F.try_variant_get("item", f"$.{name}", "string").alias(name) for name in RESULT_FIELDS], "error",
    )


def validate_replies(replies: DataFrame, schema: Node, ddl: str) -> DataFrame:
    """Add ``error`` (first failure) and ``result`` (the reply as a typed struct when valid)."""
    v = jsonv.parsed(F.col("reply"))
    checked = replies.withColumn("_v", v).withColumn("_bad", violations(F.col("_v"), schema))
    error = (
        F.when(F.col("transport_error").isNotNull(), F.lit("transport_error"))
        .when(F.col("reply").isNull() | (F.trim("reply") == ""), F.lit("empty_reply"))
        .when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(F.size("_bad") > 0, F.lit("schema_mismatch"))
    )
    return checked.withColumn("error", error).withColumn(
        "result", F.when(F.col("error").isNull(), F.from_json("reply", ddl))
    ).drop("_v", "_bad")

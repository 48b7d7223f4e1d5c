"""An audit of everything that reviews, requests and claims have stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.enrich import CONFIDENCES, LEVELS, RECOMMENDATIONS
from hearth.operators.pages import VERDICT_RULES
from hearth.operators.record_rules import Holds, Refers, broken_rules, one_of
from hearth.plans.advisory import ALERT_NORMALIZE_SQL, alert_normalize
from hearth.plans.common import Run
from hearth.plans.pages import VERDICT_CHECKS_SQL
from hearth.sources.tables import read_table

#: The key of each audited table and its rules.
AUDITED = {
    "page_reviews": ("review_id", VERDICT_RULES),
    "advisory_reviews": ("review_id", [
        Holds("priority_not_allowed", one_of("priority", LEVELS)),
        Holds("risk_not_allowed", one_of("breaking_change_risk", LEVELS)),
        Holds("confidence_not_allowed", one_of("confidence", CONFIDENCES)),
        Holds("recommendation_not_allowed", one_of("recommendation", RECOMMENDATIONS)),
        Refers("unknown_alert", ("alert_id",), "alerts"),
    ]),
    "review_requests": ("request_id", [
        Holds("bad_max_attempts", "max_attempts IS NULL OR max_attempts >= 1"),
        Refers("unknown_fetch", ("fetch_id", "page_key"), "page_fetches", optional="fetch_id"),
    ]),
    "review_claims": ("claim_id", [
        Refers("unknown_request", ("request_id",), "review_requests"),
        Refers("unknown_review", ("review_id",), "page_reviews", optional="review_id"),
    ]),
}


def stored_record_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which stored records break which rules? Broken records are quarantined whole, with all their rules."""
    run = Run(spark, "stored_record_audit")
    tables = {name: read_table(spark, base, name) for name in AUDITED}
    others = tables | {"page_fetches": read_table(spark, base, "page_fetches", ["fetch_id", "page_key"]), "alerts": alert_normalize(spark, base)}
    found = []
    for name, (key, rules) in AUDITED.items():
        broken = run.publish(broken_rules(tables[name], rules, others).filter(F.size("broken") > 0), f"quarantine/{name}")
        found.append(broken.select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), F.explode("broken").alias("rule")))
    return reduce(DataFrame.unionAll, found).distinct()


# Reference SQL (DuckDB): one row per record and broken rule.
RECORD_AUDIT_SQL = r"""
WITH""" + VERDICT_CHECKS_SQL + r""",
alerts AS (SELECT alert_id FROM (""" + ALERT_NORMALIZE_SQL + r"""))
SELECT DISTINCT 'page_reviews' AS table_name, review_id AS record_id, unnest(reasons) AS rule FROM c
UNION SELECT 'advisory_reviews', review_id, 'priority_not_allowed' FROM advisory_reviews WHERE (priority IN ('critical', 'high', 'medium', 'low')) IS NOT TRUE
UNION SELECT 'advisory_reviews', review_id, 'risk_not_allowed' FROM advisory_reviews
  WHERE (breaking_change_risk IN ('critical', 'high', 'medium', 'low')) IS NOT TRUE
UNION SELECT 'advisory_reviews', review_id, 'confidence_not_allowed' FROM advisory_reviews WHERE (confidence IN ('high', 'medium', 'low')) IS NOT TRUE
UNION SELECT 'advisory_reviews', review_id, 'recommendation_not_allowed' FROM advisory_reviews
  WHERE (recommendation IN ('apply_immediately', 'apply_with_testing', 'defer', 'skip')) IS NOT TRUE
UNION SELECT 'advisory_reviews', review_id, 'unknown_alert' FROM advisory_reviews r WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.alert_id = r.alert_id)
UNION SELECT 'review_requests', request_id, 'bad_max_attempts' FROM review_requests WHERE max_attempts < 1
UNION SELECT 'review_requests', request_id, 'unknown_fetch' FROM review_requests r
  WHERE fetch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_fetches f WHERE f.fetch_id = r.fetch_id AND f.page_key = r.page_key)
UNION SELECT 'review_claims', claim_id, 'unknown_request' FROM review_claims c
  WHERE NOT EXISTS (SELECT 1 FROM review_requests r WHERE r.request_id = c.request_id)
UNION SELECT 'review_claims', claim_id, 'unknown_review' FROM review_claims c
  WHERE review_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_reviews r WHERE r.review_id = c.review_id)
"""

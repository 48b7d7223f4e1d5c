"""Chat message text for due alerts, reminders, page alerts, device alerts and feed digests.

Messages are built with ``format_string`` over columns; missing labels fall
back to ``unknown`` or ``N/A`` so a message is always complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def advisory_messages(due: DataFrame, life: DataFrame, assessed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each due advisory notification with what its message says, and the ``message``.

    Package, ecosystem and CVE are those of the alert; severity, risk and
    versions those of its newest review.
    """
    alert = life.select("alert_id", F.col("package_name").alias("package"), "ecosystem", F.col("cve_id").alias("cve"))
    review = assessed.select("alert_id", "review_id", "breaking_change_risk", "suggested_version").join(
        reviews.select("review_id", "current_version").dropDuplicates(["review_id"]), "review_id", "left"
    )
    known = lambda name, default: F.coalesce(F.nullif(F.col(name), F.lit("")), F.lit(default)).alias(name)
    rows = due.join(alert, "alert_id", "left").join(review, "alert_id", "left").select(
        "alert_id", "repo", "alert_number", "kind", "reminder_number", F.upper(known("severity", "unknown")).alias("severity"),
        "recommendation", "package", "ecosystem", known("cve", "N/A"), known("current_version", "unknown"),
        known("suggested_version", "unknown"), "breaking_change_risk",
    )
    is_new = F.col("kind") == "new"
    part = lambda label, name: F.concat(F.lit(f"{label} "), F.col(name))
    message = F.concat_ws(
        " | ",
        F.when(is_new, F.lit("New security alert")).otherwise(F.concat(F.lit("Security reminder #"), F.col("reminder_number"))),
        part("severity", "severity"), part("package", "package"), part("ecosystem", "ecosystem"), part("in", "repo"),
        F.when(is_new, F.col("cve")), part("installed", "current_version"), part("fixed in", "suggested_version"),
        part("breaking risk", "breaking_change_risk"), part("advice:", "recommendation"),
    )
    return rows.withColumn("message", message)


def page_alert_message(rows: DataFrame) -> Column:
    """Text of a page alert from a review verdict."""
    return F.format_string(
        "Page %s: %s (%s confidence) - %s",
        F.coalesce(F.col("page_key"), F.lit("unknown")),
        F.coalesce(F.col("event_type"), F.lit("alert")),
        F.coalesce(F.col("confidence"), F.lit("unknown")),
        F.coalesce(F.col("summary"), F.lit("N/A")),
    )


def page_reminder_message(rows: DataFrame) -> Column:
    """Text of a desired-state reminder for one page."""
    return F.format_string(
        "Reminder: %s is still in the desired state (reminder %d)",
        F.coalesce(F.col("page_key"), F.lit("unknown")),
        F.col("reminder_count") + 1,
    )


def feed_digest_message(rows: DataFrame) -> Column:
    """Text of one digest listing a feed document's fresh items."""
    lines = F.transform(F.col("items"), lambda i: F.concat(F.lit("- "), i["product_alert"]))
    return F.concat(F.format_string("%d fresh items on %s\n", F.size("items"), F.col("feed")), F.array_join(lines, "\n"))

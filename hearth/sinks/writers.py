"""Sinks: typed time-series points, quarantine tables and the alert outbox.

All sinks are plain partitioned Parquet writers that only add files, so a
path that a running job reads is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hearth.sinks.growing import append_new


def write_points(
    df: DataFrame,
    path: str,
    measurement: str,
    time_col: str,
    tags: list[str],
    fields: dict[str, str],
    keys: list[str],
) -> None:
    """Append tagged points of one measurement that are not stored yet, partitioned by measurement and UTC date.

    ``fields`` maps a column to its declared type; a value that does not fit
    the type is written as null rather than as a wrongly typed field. ``keys`` tell one point from another.
    """
    points = df.select(
        F.md5(F.to_json(F.struct(*keys))).alias("point"),
        F.col(time_col).alias("time"),
        F.to_date(F.col(time_col)).alias("date"),
        F.create_map(*[x for t in tags for x in (F.lit(t), F.col(t).cast("string"))]).alias("tags"),
        *[F.col(name).try_cast(kind).alias(name) for name, kind in fields.items()],
    )
    append_new(points, f"{path}/measurement={measurement}", ["point"], "date", "time")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason columns) to a quarantine table."""
    df.write.mode("append").parquet(path)


def message_id(*parts: Column | str) -> Column:
    """Deterministic message id: the same subject and event always give the same id."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws("\u001f", *[c.cast("string") for c in cols]), 256)


def outbox_append(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Add messages whose id is not yet in the outbox; replaying a job adds nothing.

    ``messages`` needs a ``message_id`` column.
    """
    try:
        existing = spark.read.parquet(path).select("message_id")
        fresh = messages.join(existing, "message_id", "left_anti")
    except AnalysisException:
        fresh = messages
    fresh = fresh.dropDuplicates(["message_id"]).withColumn("status", F.lit("pending"))
    fresh.write.mode("append").parquet(path)

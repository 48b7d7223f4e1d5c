"""Helpers shared by the jobs: run folders, publishing results and queuing alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import run_dir, shared_dir
from hearth.sinks.writers import message_id, outbox_append

AS_OF = "2026-04-01 00:00:00"


def as_of_ts(as_of: str = AS_OF) -> Column:
    """A fixed evaluation time as a UTC timestamp literal (jobs never read the clock)."""
    return F.to_timestamp(F.lit(as_of))


class Run:
    """One run of a job: a fresh folder under the shared location for all its outputs."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.path = run_dir(spark, job)

    def publish(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Write ``df`` as this run's ``name`` table and return it read back.

        Reading the written files back cuts the lineage, so later steps and
        retries start from stored data rather than recomputing the plan.
        """
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def quarantine(self, rejects: DataFrame, name: str = "quarantine") -> None:
        rejects.write.mode("append").parquet(f"{self.path}/{name}")

    def notify(
        self,
        rows: DataFrame,
        subject_kind: str,
        subject_key: Column | str,
        message_type: Column | str,
        id_parts: list[Column | str],
        outbox: str = "outbox",
    ) -> None:
        """Queue one message per row in the job's outbox, which all its runs share.

        Ids are deterministic, so neither a replay nor a later run adds a message again.
        """
        key = F.col(subject_key) if isinstance(subject_key, str) else subject_key
        kind = F.lit(message_type) if isinstance(message_type, str) else message_type
        messages = rows.select(
            message_id(F.lit(self.job), *id_parts).alias("message_id"),
            F.lit(subject_kind).alias("subject_kind"),
            key.cast("string").alias("subject_key"),
            kind.alias("message_type"),
            F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("body"),
        )
        outbox_append(self.spark, messages, f"{shared_dir(self.spark)}/hearth/{outbox}/{self.job}")

"""Tables that outlive a run: each publication is a new version, and a small record names the current one.

A version is written to a folder of its own and recorded last, so a run that
fails half-way leaves the former version in place, and readers never see a
path change under them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hearth.session import shared_dir


def table_path(spark: SparkSession, name: str, source: str = "") -> str:
    """Where a named table lies in the shared folder, one for each ``source`` that jobs read."""
    of = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/hearth/tables/{name}/{of}"


class StoredTable:
    """A named table in the shared folder, one for each ``source`` that jobs read."""

    def __init__(self, spark: SparkSession, name: str, source: str = ""):
        self.spark = spark
        self.path = table_path(spark, name, source)

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the current version and return it as stored."""
        version = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(version)
        record = self.spark.createDataFrame([(time.time_ns(), version)], "at long, version string").coalesce(1)
        record.write.mode("append").parquet(f"{self.path}/versions")
        return self.spark.read.parquet(version)

    def append(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Add the rows whose ``keys`` are not stored yet, as a new version; return the whole table."""
        stored = self.current()
        if stored is None:
            return self.replace(df.dropDuplicates(keys))
        fresh = df.dropDuplicates(keys).join(stored.select(*keys), keys, "left_anti")
        return self.replace(stored.unionByName(fresh, allowMissingColumns=True))

    def current(self) -> DataFrame | None:
        """The version published last, or None if there is none yet."""
        try:
            records = self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException:  # no run has published it
            return None
        return self.spark.read.parquet(records.agg(F.max_by("version", "at")).first()[0])

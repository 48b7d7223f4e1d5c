"""Readers for the landed Parquet tables.

Each reader selects only the columns a job needs so the Parquet scan prunes
the rest, and filters written after it are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.session import configure


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{base}/{name}.parquet``, optionally keeping only ``columns``, under the settings the jobs assume."""
    df = configure(spark).read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df

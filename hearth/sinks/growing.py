"""Tables that grow from run to run.

A run adds what is not stored yet and leaves the rest alone. Tables are partitioned, mostly by
day or month: only the partitions that new rows fall in are read, and a run that is
repeated, or was lost half-way, adds exactly what is missing. One run at a time may write to a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def append_new(
    rows: DataFrame, path: str, keys: list[str], part: str | None = None, order: str | None = None, parts: list | None = None
) -> None:
    """Append the rows whose ``keys`` are not stored yet in their ``part``; of several with equal keys, one.

    ``parts`` are those that ``rows`` has, if the caller knows.

    Files are split by size, so a day with most of the rows is written by many tasks, and
    sorted by ``order``, so a range of it is read from the files and row groups that hold it.
    """
    keys = [*keys, *[part] * (part is not None)]
    fresh = rows.dropDuplicates(keys)
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException:  # nothing is stored yet
        stored = None
    if stored is not None:
        if part:
            parts = parts or [r[0] for r in rows.select(part).distinct().collect()]
            stored = stored.filter(F.col(part).isin(parts))
        old = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        fresh = fresh.join(old, same, "left_anti")
    if part:
        fresh = fresh.hint("rebalance", part)
    if order:
        fresh = fresh.sortWithinPartitions(*[part] * (part is not None), order)
    writer = fresh.write.mode("append")
    (writer.partitionBy(part) if part else writer).parquet(path)


def sizes(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    """How many rows each named table has; 0 if it isn't there. Only file footers are read."""
    counts = []
    for name, path in paths.items():
        try:
            counts.append(spark.read.parquet(path).agg(F.lit(name).alias("name"), F.count("*").alias("n")))
        except AnalysisException:
            continue
    found = {r["name"]: r["n"] for r in reduce(DataFrame.union, counts).collect()} if counts else {}
    return {name: found.get(name, 0) for name in paths}

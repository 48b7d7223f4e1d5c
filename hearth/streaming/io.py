"""Stream sources over landed Parquet files and restart-safe sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearth.sinks.growing import append_new


def landed(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files landed under ``path``, oldest file first; without a limit, all new ones are one batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trigger(writer, every: str | None):
    """Catch up on what has landed and stop (``every`` None), or run every ``every`` (e.g. "1 minute")."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, every: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet with the exactly-once file sink (its log lives in ``path``)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger(writer, every).start(path)


def keyed_append_stream(
    stream: DataFrame, path: str, checkpoint: str, keys: list[str], partition_col: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each micro-batch idempotently by ``keys``."""

    def append(rows: DataFrame, _id: int) -> None:
        rows.persist()  # read twice, for its partitions and to be stored; the stream's work is done once
        try:
            append_new(rows, path, keys, partition_col)
        finally:
            rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return trigger(writer, every).start()

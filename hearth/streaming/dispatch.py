"""Device alerts on their way to chat.

The monitors run as streams and put one message for each alert into an outbox. Another stream sends what lands there and stores
every send. It also reads that log: a send that failed lands as a message to be sent once more, so what waits
outlives a restart, and nothing that was delivered is looked at again. The time between two batches is the time before a retry.

The checkpoint of the sending stream belongs to its log. A lost executor may repeat sends that were not stored yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.delivery import DELIVERED, Sender, send
from hearth.sinks.writers import message_id
from hearth.streaming.faults import READ, fault_alerts, lists_and_timers
from hearth.streaming.io import keyed_append_stream, landed, trigger
from hearth.streaming.telemetry import air_alerts, ups_alerts

MESSAGE = "message_id string, kind string, device_id string, record_id long, channel string, message string"
OUTBOX = f"{MESSAGE}, month date"
SENDS = f"{MESSAGE}, attempt int, http_status int, response_body string, sent_at timestamp, batch long"
CHANNEL = "#iot"
#: What the messages of each kind say; those about UPS units bring their own text.
TEXTS = {
    "air_threshold_alerts": "particulates are over a limit",
    "sensor_read_failure_alerts": "reads keep failing",
    "plug_error_alerts": "errors keep coming",
}


def outbox_messages(alerts: DataFrame, kind: Column, record: str, at: str, text: Column) -> DataFrame:
    """One message per alert. Its id follows from the alert, so an alert found again adds none."""
    return alerts.select(
        message_id(kind, "device_id", record).alias("message_id"), kind.alias("kind"), "device_id", F.col(record).alias("record_id"),
        F.lit(CHANNEL).alias("channel"), F.concat(text, F.lit(" (record "), F.col(record).cast("string"), F.lit(")")).alias("message"),
        F.trunc(at, "month").alias("month"),
    )


def start_monitors(
    dumps: DataFrame, frames: DataFrame, messages: DataFrame, outbox: str, checkpoint: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the UPS, particulate and fault monitors; each fills its own part of the outbox."""
    says = lambda kind: F.concat(F.col("device_id"), F.lit(": "), F.element_at(F.create_map(*[F.lit(x) for kv in TEXTS.items() for x in kv]), kind))
    air = F.lit("air_threshold_alerts")
    fault = F.when(F.col("fault") == READ, F.lit("sensor_read_failure_alerts")).otherwise(F.lit("plug_error_alerts"))
    parts = {
        "ups": outbox_messages(ups_alerts(dumps), F.col("kind"), "seq", "ts", F.col("message")),
        "air": outbox_messages(air_alerts(frames), air, "seq", "ts", says(air)),
        "faults": outbox_messages(fault_alerts(messages), fault, "message_id", "received_at", says(fault)),
    }
    with lists_and_timers(dumps.sparkSession):
        return [
            keyed_append_stream(rows, f"{outbox}/monitor={name}", f"{checkpoint}/{name}", ["message_id"], "month", every)
            for name, rows in parts.items()
        ]


def start_dispatch(spark: SparkSession, outbox: str, sends: str, sender: Sender, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Send new messages, and those whose last send failed."""
    for path, schema, part in ((outbox, OUTBOX, "month"), (sends, SENDS, "batch")):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(part).parquet(path)  # a stream needs its folder
    columns = [field.split()[0] for field in MESSAGE.split(", ")]
    new = landed(spark, outbox, OUTBOX, 1000).select(*columns, F.lit(1).alias("attempt"))
    failed = landed(spark, sends, SENDS, 1000).filter(f"NOT {DELIVERED}").select(*columns, (F.col("attempt") + 1).alias("attempt"))

    def send_batch(rows: DataFrame, batch: int) -> None:
        # a batch that is run again after a failure leaves out what it had stored
        stored = rows.sparkSession.read.schema(SENDS).parquet(sends).filter(F.col("batch") == batch)
        todo = rows.join(stored.select("message_id"), "message_id", "left_anti")
        again = F.when(F.col("attempt") > 1, F.lit(" - sent again")).otherwise(F.lit(""))
        sent = send(todo.withColumn("text", F.concat("message", again)), sender, F.current_timestamp(), "sent_at")
        sent.withColumn("batch", F.lit(batch).cast("long")).select(*stored.columns).write.mode("append").partitionBy("batch").parquet(sends)

    writer = new.unionByName(failed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(send_batch)
    return trigger(writer, every).start()


def message_states(spark: SparkSession, sends: str) -> DataFrame:
    """How often was each message sent, and did it arrive?"""
    log = spark.read.schema(SENDS).parquet(sends)
    return log.groupBy("kind", "device_id", "record_id").agg(F.count("*").cast("int").alias("attempts"), F.bool_or(F.expr(DELIVERED)).alias("delivered"))

"""Alert delivery: send pending outbox messages through an injected sender and record attempts.

Delivery is at least once: messages already delivered (status 200 with the
body ``ok``) are never sent again, ids are deterministic, and every attempt
is appended to the delivery log that later settles the outbox.
"""

from __future__ import annotations

from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
])


class Sender(Protocol):
    def send(self, channels: list[str], texts: list[str]) -> list[tuple[int | None, str | None]]:
        """One (HTTP status, response body) per message; status None when nothing was sent."""
        ...


class WebhookSender:
    """Posts each message as ``{"text": ...}`` to the channel's webhook URL."""

    def __init__(self, urls: dict[str, str], timeout_seconds: float = 30.0):
        self.urls, self.timeout = urls, timeout_seconds

    def send(self, channels, texts):
        import json
        import urllib.request

        out = []
        for channel, text in zip(channels, texts):
            url = self.urls.get(channel)
            if url is None:
                out.append((None, None))
                continue
            req = urllib.request.Request(url, data=json.dumps({"text": text}).encode(), headers={"Content-Type": "application/json"})
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    out.append((resp.status, resp.read().decode(errors="replace")))
            except Exception as exc:  # failed sends are recorded, not raised
                out.append((getattr(exc, "code", None), str(exc)))
        return out


class RecordingSender:
    """Offline stand-in that accepts every message (200, ``ok``); for dry runs and tests."""

    def send(self, channels, texts):
        return [(200, "ok") for _ in texts]


#: The condition that a message arrived.
DELIVERED = "coalesce(http_status = 200 AND response_body = 'ok', false)"


def _send(sender: Sender):
    def run(batches):
        for pdf in batches:
            results = sender.send(list(pdf["channel"]), list(pdf["text"]))
            yield pd.DataFrame({
                "message_id": pdf["message_id"],
                "http_status": pd.array([s for s, _ in results], dtype="Int32"),
                "response_body": [b for _, b in results],
            })
    return run


def send(pending: DataFrame, sender: Sender, attempted_at: Column, time: str = "attempted_at") -> DataFrame:
    """Send each message once; returns the messages with what came back in place of their text."""
    attempts = pending.select("message_id", "channel", "text").mapInPandas(_send(sender), ATTEMPT_SCHEMA)
    return pending.drop("text").join(attempts, "message_id").withColumn(time, attempted_at)


def deliver(messages: DataFrame, log: DataFrame, sender: Sender, attempted_at: Column) -> DataFrame:
    """Send messages not yet delivered according to ``log``; returns the new attempt rows.

    ``messages`` needs message_id, channel, subject_kind, subject_key, message_type and text.
    """
    done = log.filter(DELIVERED).select("message_id").distinct()
    pending = messages.dropDuplicates(["message_id"]).join(done, "message_id", "left_anti")
    return send(pending, sender, attempted_at)

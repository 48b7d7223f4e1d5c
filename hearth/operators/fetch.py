"""Conditional fetching of watched pages with an injected transport.

Each request carries the validators stored for its page (ETag and
Last-Modified). A not-modified reply has no body and keeps the stored
validators unless it sends new ones.
"""

from __future__ import annotations

from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType([
    T.StructField("page_key", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("new_etag", T.StringType()),
    T.StructField("new_last_modified", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])


class Transport(Protocol):
    def fetch(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Answer a batch of requests (page_key, url, etag, last_modified, ...) with RESPONSE_SCHEMA rows."""
        ...


class HttpTransport:
    """Conditional GET with ``If-None-Match`` / ``If-Modified-Since``."""

    def __init__(self, timeout_seconds: float = 30.0):
        self.timeout = timeout_seconds

    def fetch(self, batch):
        import urllib.error
        import urllib.request

        rows = []
        for r in batch.itertuples(index=False):
            headers = {}
            if r.etag:
                headers["If-None-Match"] = r.etag
            if r.last_modified:
                headers["If-Modified-Since"] = r.last_modified
            try:
                with urllib.request.urlopen(urllib.request.Request(r.url, headers=headers), timeout=self.timeout) as resp:
                    rows.append((r.page_key, resp.status, resp.geturl(), resp.headers.get("ETag"),
                                 resp.headers.get("Last-Modified"), resp.read().decode(errors="replace"), None))
            except urllib.error.HTTPError as exc:
                rows.append((r.page_key, exc.code, r.url, exc.headers.get("ETag"), exc.headers.get("Last-Modified"), None,
                             None if exc.code == 304 else str(exc)))
            except Exception as exc:  # timeouts and connection errors become rows
                rows.append((r.page_key, None, r.url, None, None, None, f"{type(exc).__name__}: {exc}"))
        return pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])


class ReplayTransport:
    """Offline stand-in that answers from a recorded response carried on each request
    (``recorded_*`` columns), replying 304 when the stored validators still match."""

    def fetch(self, batch):
        rows = []
        for r in batch.itertuples(index=False):
            same = (r.etag is not None and r.etag == r.recorded_etag) or (
                r.last_modified is not None and r.last_modified == r.recorded_last_modified
            )
            if same:
                rows.append((r.page_key, 304, r.url, r.recorded_etag, None, None, None))
            else:
                status = None if pd.isna(r.recorded_status) else int(r.recorded_status)
                rows.append((r.page_key, status, r.recorded_final_url, r.recorded_etag, r.recorded_last_modified,
                             r.recorded_html, r.recorded_error))
        return pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])


def _run(transport: Transport):
    def run(batches):
        for pdf in batches:
            out = transport.fetch(pdf)
            out["http_status"] = out["http_status"].astype("Int32")
            yield out
    return run


def conditional_fetch(requests: DataFrame, transport: Transport, fetched_at: Column) -> DataFrame:
    """Fetch every requested page; ``requests`` holds page_key, url, etag and last_modified
    (the stored validators) plus anything the transport reads."""
    replies = requests.mapInPandas(_run(transport), RESPONSE_SCHEMA)
    joined = requests.select("page_key", "url", "etag", "last_modified").join(replies, "page_key")
    not_modified = F.coalesce(F.col("http_status") == 304, F.lit(False))
    return joined.select(
        "page_key", "url", fetched_at.alias("requested_at"), "http_status", "final_url",
        F.when(not_modified, F.coalesce("new_etag", "etag")).otherwise(F.col("new_etag")).alias("etag"),
        F.when(not_modified, F.coalesce("new_last_modified", "last_modified")).otherwise(F.col("new_last_modified")).alias("last_modified"),
        F.when(~not_modified, F.col("html")).alias("html"),
        not_modified.alias("not_modified"),
        "error",
    )

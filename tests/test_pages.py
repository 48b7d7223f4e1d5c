"""Page watch: HTML extraction rules and per-page replays, checked against plain loops."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pytest
from hearth.operators import pages


def test_few_pages_of_a_batch_are_held_at_once():
    # made-up pages for the test
    html_of = [f"<p class='n'>page {i}</p><button>b{i}</button>" for i in range(250)]
    batch = pa.RecordBatch.from_pydict({
        "fetch_id": list(range(250)), "page_key": ["p"] * 250, "final_url": [None] * 250, "html": html_of, "css_selectors": [[".n"], None] * 125,
    })
    parts = list(pages._extract_batches([batch]))
    assert max(part.num_rows for part in parts) == pages.PAGES_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["fetch_id"] for row in rows] == list(range(250))
    assert rows[248]["selector_hits"] == [{"selector": ".n", "texts": ["page 248"], "reason": None}]
    assert rows[249]["selector_hits"] == [] and rows[249]["button_texts"] == ["b249"] and rows[249]["page_text"] == "page 249\nb249"


@pytest.fixture(scope="module")
def replay(spark, sf001):
    d = os.path.dirname(sf001) + "/sf0.01"
    targets = pages.normalize_targets(spark.read.parquet(f"{d}/watch_targets.parquet"))
    fetches = spark.read.parquet(f"{d}/page_fetches.parquet")
    reviews = spark.read.parquet(f"{d}/page_reviews.parquet")
    content = pages.extract_content(fetches, targets).cache()
    hashes = pages.content_hash(content, pages.pattern_hits(content, targets)).cache()
    decided = pages.change_decisions(fetches, targets, hashes, reviews, bucket_seconds=3 * 86400).cache()
    return dict(targets=targets.toPandas(), fetches=fetches.drop("html").toPandas(), reviews=reviews.toPandas(),
                hashes=hashes.toPandas(), decided=decided, spark_hashes=hashes, spark_reviews=reviews)


def _status(s):
    if s is None:
        return None
    s = s.strip().lower()
    return s if s in pages.PAGE_STATUSES else None


def _loop_decisions(t):
    active = set(t["targets"].query("valid and enabled")["page_key"])
    h = dict(zip(t["hashes"]["fetch_id"], t["hashes"]["content_hash"]))
    rv = t["reviews"].drop_duplicates("review_id").copy()
    rv["st"] = rv["result_page_status"].map(_status)
    rv = rv[rv["st"].notna()].sort_values(["reviewed_at", "review_id"])
    out = {}
    for page, g in t["fetches"].sort_values(["requested_at", "fetch_id"]).groupby("page_key"):
        had = False
        prev_ok = None
        pr = rv[rv["page_key"] == page]
        for f in g.itertuples():
            st = None if pd.isna(f.http_status) else int(f.http_status)
            applied = pr[pr["reviewed_at"] < f.requested_at]
            review = applied.iloc[-1] if len(applied) else None
            if page not in active:
                d = "skipped_disabled"
            elif st not in (200, 304) or (st == 304 and not had):
                d = "fetch_failed"
            elif st == 304:
                d = "not_modified"
            elif not had:
                d = "first_observation"
            elif review is None or review["st"] == "unknown":
                d = "previous_unknown"
            elif h.get(review["fetch_id"]) != h.get(f.fetch_id):
                d = "content_changed"
            elif (f.requested_at - prev_ok) >= pd.Timedelta(hours=120):
                d = "forced_refresh"
            else:
                d = "content_unchanged"
            out[f.fetch_id] = d
            if d not in ("skipped_disabled", "fetch_failed"):
                prev_ok = f.requested_at
            if st == 200:
                had = True
    return out


def test_change_detection_matches_loop(replay):
    got = {r.fetch_id: r.decision for r in replay["decided"].select("fetch_id", "decision").collect()}
    assert got == _loop_decisions(replay)


def test_review_queue_matches_loop(replay):
    q = pages.review_queue(replay["decided"], replay["spark_reviews"], bucket_seconds=3 * 86400).toPandas()
    decided = replay["decided"].toPandas()
    h = dict(zip(decided["fetch_id"], decided["content_hash"]))
    rv = replay["reviews"].drop_duplicates("review_id")
    order = {r.fetch_id: (r.requested_at, r.fetch_id) for r in decided.itertuples()}
    want = {}
    for page, g in decided[decided["queued"]].sort_values(["requested_at", "fetch_id"]).groupby("page_key"):
        open_requests = []
        for f in g.itertuples():
            joined = None
            for req in open_requests:
                if h[req] != f.content_hash:
                    continue
                closing = [r.reviewed_at for r in rv.itertuples()
                           if r.fetch_id in order and h.get(r.fetch_id) == h[req] and order[r.fetch_id] >= order[req]
                           and decided.loc[decided.fetch_id == r.fetch_id, "page_key"].iloc[0] == page
                           and r.reviewed_at < f.requested_at]
                if not closing:
                    joined = req
            if joined is None:
                open_requests.append(f.fetch_id)
                want[f.fetch_id] = (f.fetch_id, True)
            else:
                want[f.fetch_id] = (joined, False)
    got = {r.fetch_id: (r.request_id, r.created) for r in q.itertuples()}
    assert got == want

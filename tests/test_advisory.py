"""Advisory lifecycle replay and fingerprints, checked against plain Python."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from datetime import datetime

import pandas as pd
import pytest

from hearth.operators import advisory
from hearth.plans import advisory as jobs


def _norm_rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for r in pdf.drop_duplicates(["sync_id", "repo", "number"]).to_dict("records"):
        dep = r["dependency"] or {}
        adv = r["security_advisory"] or {}
        vul = r["security_vulnerability"] or {}
        pkg = vul.get("package") or {}
        fpv = vul.get("first_patched_version") or {}
        manifest = r["manifest"] if r["manifest"] else dep.get("manifest_path")
        out.append({
            "sync_id": r["sync_id"], "repo": r["repo"], "alert_id": f"{r['repo']}#{r['number']}",
            "source_state": r["state"] if r["state"] else "open",
            "package_name": pkg.get("name"), "ecosystem": pkg.get("ecosystem"), "manifest_path": manifest,
            "scope": dep.get("scope"), "relationship": dep.get("relationship"), "severity": adv.get("severity"),
            "summary": adv.get("summary"), "cve_id": adv.get("cve_id"), "ghsa_id": adv.get("ghsa_id"),
            "vulnerable_version_range": vul.get("vulnerable_version_range"),
            "first_patched_version": fpv.get("identifier"),
        })
    return out


def _fp(row: dict) -> str:
    doc = {k: row[k] for k in advisory.FINGERPRINT_FIELDS}
    text = json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def frames(spark, sf001):
    alerts = spark.read.parquet(os.path.join(sf001, "advisory_alerts.parquet"))
    syncs = spark.read.parquet(os.path.join(sf001, "advisory_syncs.parquet"))
    return alerts, syncs


def test_fingerprint_matches_python(spark, frames, sf001):
    alerts, _ = frames
    got = {(r.sync_id, r.alert_id): r.source_fingerprint
           for r in advisory.fingerprint(advisory.normalize(alerts)).select("sync_id", "alert_id", "source_fingerprint").collect()}
    rows = _norm_rows(pd.read_parquet(os.path.join(sf001, "advisory_alerts.parquet")))
    assert len(got) == len(rows)
    for row in rows:
        assert got[(row["sync_id"], row["alert_id"])] == _fp(row)


def test_fingerprint_escapes_like_python(spark):
    # made-up alert text for the test: quotes, controls, non-ASCII and an astral character
    summary = 'a "q" \\ \t\n\x01 é 日本 😀 \x7f'
    df = spark.createDataFrame([(summary,)], "summary string")
    from hearth.functions import jsontext
    from pyspark.sql import functions as F

    got = df.select(jsontext.quote(F.col("summary"))).first()[0]
    assert got == json.dumps(summary)


def _loop_replay(alert_rows: list[dict], syncs: pd.DataFrame) -> dict:
    state: dict[str, dict] = {}
    by_sync: dict[int, list[dict]] = {}
    for r in alert_rows:
        by_sync.setdefault(r["sync_id"], []).append(r)
    live = syncs[syncs["http_status"].notna()].sort_values(["repo", "started_at", "sync_id"])
    for s in live.itertuples():
        t = s.started_at
        seen_ids = set()
        for r in by_sync.get(s.sync_id, []):
            fp = _fp(r)
            cur = state.get(r["alert_id"])
            if cur is None:
                reason = "new_alert"
            elif cur["source_fingerprint"] != fp:
                reason = "alert_changed"
            elif cur["status"] != "open":
                reason = "reopened_or_seen_open_again"
            else:
                reason = None
            new = dict(cur or {})
            if reason:
                new.update(needs_review=True, review_reason=reason, last_state_change_at=t)
            new.update(status="open", source_fingerprint=fp, severity=r["severity"], repo=r["repo"],
                       last_seen_open_at=t, last_synced_at=t, resolved_at=None)
            new.setdefault("first_seen_at", t)
            state[r["alert_id"]] = new
            seen_ids.add(r["alert_id"])
        if s.complete:
            for aid, st in state.items():
                if st["repo"] == s.repo and st["status"] == "open" and aid not in seen_ids:
                    st.update(status="closed_pending_reason", resolved_at=t, last_state_change_at=t, last_synced_at=t)
    return state


def test_state_sync_matches_loop(spark, frames, sf001):
    alerts, syncs = frames
    normalized = advisory.normalize(alerts)
    synced = advisory.ordered_syncs(syncs)
    life = advisory.lifecycle(advisory.sightings(advisory.fingerprint(normalized), synced)).toPandas()
    want = _loop_replay(_norm_rows(pd.read_parquet(os.path.join(sf001, "advisory_alerts.parquet"))), syncs.toPandas())
    assert set(life["alert_id"]) == set(want)
    for r in life.to_dict("records"):
        w = want[r["alert_id"]]
        for col in ("status", "source_fingerprint", "needs_review", "review_reason"):
            assert r[col] == w[col], (r["alert_id"], col)
        for col in ("first_seen_at", "last_seen_open_at", "last_state_change_at", "last_synced_at", "resolved_at"):
            a, b = r[col], w[col]
            if b is None or pd.isna(b):
                assert a is None or pd.isna(a), (r["alert_id"], col)
            else:
                assert pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None), (r["alert_id"], col)


def test_daily_report(spark, sf001):
    alerts = _norm_rows(pd.read_parquet(os.path.join(sf001, "advisory_alerts.parquet")))
    syncs = pd.read_parquet(os.path.join(sf001, "advisory_syncs.parquet"))
    want: dict[tuple, list] = {}
    fingerprints: dict[str, str] = {}
    opened: dict[str, set] = {}
    for s in syncs[syncs["http_status"].notna()].sort_values(["started_at", "sync_id"]).itertuples():
        row = want.setdefault((s.started_at.date(), s.repo), [0, 0, 0, 0])
        now = {r["alert_id"]: _fp(r) for r in alerts if r["sync_id"] == s.sync_id}
        is_open = opened.setdefault(s.repo, set())
        row[0] += len(now.keys() - is_open)
        row[1] += sum(fingerprints.get(a, fp) != fp for a, fp in now.items())
        row[2] += len(is_open - now.keys()) if s.complete else 0
        fingerprints |= now
        opened[s.repo] = set(now) | (set() if s.complete else is_open)
        row[3] = len(opened[s.repo])
    got = {(r["day"], r["repo"]): [r["opened"], r["changed"], r["closed"], r["open_alerts"]] for r in jobs.daily_sync(spark, sf001).collect()}
    assert got == want

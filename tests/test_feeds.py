"""Feed and rate-series jobs on small landed responses built here, odd rows included."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from hearth.operators import payloads, rates

SCHEMA = "payload_id long, source string, target string, fetched_at timestamp, http_status int, body string"
T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
def as_of():
    return F.to_timestamp(F.lit("2026-04-01 00:00:00"))


def landed(spark, rows):
    out = []
    for i, (source, target, body, *rest) in enumerate(rows):
        status = rest[0] if rest else 200
        fetched = rest[1] if len(rest) > 1 else T0 + datetime.timedelta(minutes=i)
        out.append((i + 1, source, target, fetched, status, body if isinstance(body, str) or body is None else json.dumps(body)))
    return spark.createDataFrame(out, SCHEMA)


WEATHER = {"weather": [{"main": "Clear", "description": "clear sky"}],
           "main": {"temp": 50.9, "feels_like": 50.45, "temp_min": 45.94, "temp_max": 53.52, "pressure": 1027, "humidity": 61},
           "wind": {"speed": 4.87}, "dt": 1767227945, "extra": True}


def test_intake_reasons(spark):
    rows = [
        ("stock_quote", "A", {"pc": 1}),
        ("stock_quote", "A", {"pc": 1}, 200, T0),  # a re-landed copy of the first row
        ("stock_quote", "B", None, None),
        ("stock_quote", "B", "oops", 503),
        ("stock_quote", "B", "  \n "),
        ("stock_quote", "B", '{"c": 501.79, "d": '),
        ("stock_quote", "B", '{"c": 1}trailing'),
        ("rss", "feed", "<rss><channel></channel></rss>"),
    ]
    df = landed(spark, rows)
    got = {r.payload_id: r.reason for r in payloads.intake(df).collect()}
    assert got == {1: None, 2: "duplicate_landing", 3: "transport_error", 4: "http_error", 5: "empty_body",
                   6: "invalid_json", 7: "invalid_json", 8: None}


def test_schema_gate_rules(spark):
    bad = json.loads(json.dumps(WEATHER))
    bad["main"]["temp"] = "1.2"          # text is never a number
    bad["main"]["humidity"] = None       # a present null fails its type
    del bad["wind"]["speed"]             # a missing key
    bad["dt"] = 1767227945.5             # not an integer
    empty = json.loads(json.dumps(WEATHER))
    empty["weather"] = []
    rows = [("weather_current", "X", WEATHER), ("weather_current", "X", bad), ("weather_current", "X", empty),
            ("air_quality", "Y", {"list": [{"components": {"co": 1, "pm2_5": None, "pm10": "3"}}]}),
            ("stock_quote", "Z", {"pc": None, "o": 1, "l": 2, "dp": True})]
    got = sorted((r.payload_id, r.path, r.rule) for r in payloads.schema_violations(landed(spark, rows)).collect())
    assert got == [
        (2, "dt", "wrong_type"), (2, "main.humidity", "null"), (2, "main.temp", "wrong_type"), (2, "wind.speed", "missing"),
        (3, "weather[0]", "missing"),
        (4, "list[0].components.pm10", "wrong_type"), (4, "list[0].components.pm2_5", "null"),
        (5, "dp", "wrong_type"), (5, "pc", "null"),
    ]


def _series(values):
    return {"data": [{"date": d, "value": v} for d, v in values]}


def test_bond_backfill_and_append(spark):
    first = _series([("2026-01-04", "2.49"), ("2026-01-03", "."), ("2026-02-30", "2.0"), ("2026-01-02", "1.94"), ("2026-01-02", "9.9")])
    rows = [("bond_series", "s", first),
            ("bond_series", "s", _series([("2026-01-04", "3.0")])),     # not after the stored maximum
            ("bond_series", "s", _series([("2026-01-06", ".")])),       # bad rate
            ("bond_series", "s", _series([("2026-01-05", "2.5")])),
            ("bond_series", "t", _series([("2026-01-01", "x")])),       # nothing usable to start with
            ("bond_series", "t", _series([("2026-01-02", "1.0")]))]
    usable = payloads.usable(landed(spark, rows), "bond_series")
    got = sorted((r.series, str(r.date), r.rate, r.payload_id) for r in rates.bond_latest_append(usable).collect())
    assert got == [("s", "2026-01-02", 1.94, 1), ("s", "2026-01-04", 2.49, 1), ("s", "2026-01-05", 2.5, 4), ("t", "2026-01-02", 1.0, 6)]
    back = sorted((r.series, str(r.date), r.rate) for r in rates.bond_backfill(payloads.latest_per_target(usable), n=2).collect())
    assert back == [("s", "2026-01-05", 2.5), ("t", "2026-01-02", 1.0)]


def test_yield_csv_by_header_and_snapshots(spark):
    header = ["Date", "30 Yr", "1 Mo", "2 Mo", "3 Mo", "4 Mo", "6 Mo", "1 Yr", "2 Yr", "3 Yr", "5 Yr", "7 Yr", "10 Yr", "20 Yr"]
    lines = [" , ".join(header)]
    lines.append("01/03/2026,4.5," + ",".join(["1.0"] * 12))
    lines.append("01/02/2026,4.4," + ",".join(["1.1"] * 11) + ",")
    lines.append("13/45/2026,1," + ",".join(["1"] * 12))
    lines.append("")
    csv = "\r\n".join(lines)
    usable = payloads.usable(landed(spark, [("yield_csv", "c", csv)]), "yield_csv")
    parsed = rates.yield_csv_rows(usable).orderBy("date").collect()
    assert [(str(r.date), r["30_yr"], r["1_mo"], r["20_yr"]) for r in parsed] == [("2026-01-02", 4.4, 1.1, None), ("2026-01-03", 4.5, 1.0, 1.0)]
    clean = rates.yield_curve_clean(rates.yield_csv_rows(usable))
    snaps = rates.yield_curve_snapshots(clean, baseline="2026-01-03")
    got = sorted((r.snapshot, r.ttm, r.tenor_order, r.ytm) for r in snaps.filter("tenor_order in (1, 13)").collect())
    assert got == [("baseline", "1mo", 1, 1.0), ("baseline", "30yr", 13, 4.5), ("latest", "1mo", 1, 1.0), ("latest", "30yr", 13, 4.5)]
    wide = rates.yield_curve_side_by_side(snaps).filter("bond_term = '30yr'").first()
    assert (wide.latest, wide.six_month, wide.year_ago, wide.baseline) == (4.5, None, None, 4.5)

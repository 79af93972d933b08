"""Sales feed parsing, check-day versions and the snapshot merge.

Every payload below is made up for the test.
"""

import datetime as dt
import json

import pytest

from comanda.model import CHECK_LINES_SCHEMA, SALES_FEED_SCHEMA
from comanda.operators import versions
from comanda.sources.feed import parse_feed
from tests.util import close

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def rec(conta, qtd=1, net=10.0, service=1.0, day=5, cat="Tche", company="U1", **extra):
    r = {"conta": conta, "Empresa": company, "Ano": 2026, "Mes": 1, "Dia": day, "Data": f"2026-01-{day:02d}",
         "Categoria": cat, "QTD": qtd, "TotalLiq": net, "servico": service}
    r.update(extra)
    return r


def columns(records):
    keys = list(records[0])
    return {k: [r[k] for r in records] for k in keys}


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        (1, T0, 200, json.dumps([rec(100), rec(100, cat="Bebidas", net=5.5, service=None)])),
        (2, T0 + dt.timedelta(hours=9), 200, json.dumps([rec("100", qtd=3, net=30.0)])),
        (3, T0, 200, json.dumps(columns([rec(200), rec(200, qtd="2.5", net="12.90")]))),
        (4, T0, 200, json.dumps([rec(300, net="12,90"), rec(301, Garcom="Ana"), {"conta": 302, "Ano": "2026"}])),
        (5, T0, 503, "<html>Service unavailable</html>"),
        (6, T0, 204, None),
        (7, T0, 200, '[{"conta": 1, "QTD": 2'),
        (8, T0, 200, "[]"),
        (9, T0, 200, json.dumps({"conta": [1, 2], "QTD": [1]})),
        (10, T0, 200, json.dumps([1, 2])),
        (11, T0 - dt.timedelta(hours=1), 200, json.dumps([rec(100, qtd=7)])),
    ]
    return spark.createDataFrame(rows, SALES_FEED_SCHEMA)


def test_payload_and_record_quarantine(feed):
    parsed = parse_feed(feed)
    bad_payloads = {r["feed_id"]: r["reason"] for r in parsed.bad_payloads.collect()}
    assert set(bad_payloads) == {5, 6, 7, 9, 10}
    bad_records = {(r["feed_id"], r["record_no"]) for r in parsed.bad_records.collect()}
    assert bad_records == {(4, 0), (4, 2)}


def test_lines_are_typed_exactly(feed):
    lines = {(r["feed_id"], r["record_no"]): r for r in parse_feed(feed).lines.collect()}
    assert set(lines) == {(1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (4, 1), (11, 0)}
    assert lines[(1, 0)]["check_id"] == "100" and lines[(2, 0)]["check_id"] == "100"
    assert str(lines[(3, 1)]["qty"]) == "2.5000" and str(lines[(3, 1)]["net"]) == "12.9000"
    assert lines[(1, 1)]["service"] is None and lines[(1, 1)]["category"] == "Bebidas"


def test_current_versions_keep_latest_payload(feed):
    cur = versions.current_versions(parse_feed(feed).lines).collect()
    per_check = {}
    for r in cur:
        per_check.setdefault(r["check_id"], set()).add(r["feed_id"])
    assert per_check == {"100": {2}, "200": {3}, "301": {4}}


def test_merge_replaces_groups_and_is_idempotent(spark, feed):
    snapshot = spark.createDataFrame([
        ("100", "U1", 2026, 1, 5, "2026-01-05", "Tche", 9.0, 99.0, 9.9),
        ("100", "U1", 2026, 1, 6, "2026-01-06", "Tche", 1.0, 10.0, 1.0),
        ("555", "U1", 2026, 1, 5, "2026-01-05", "Prime", 2.0, 20.0, 2.0),
    ], CHECK_LINES_SCHEMA)
    records = parse_feed(feed).lines
    once = versions.merge_into_snapshot(snapshot, records)
    got = sorted((r["check_id"], r["day"], r["qty"]) for r in once.collect())
    assert got == [("100", 5, 3.0), ("100", 6, 1.0), ("200", 5, 1.0), ("200", 5, 2.5), ("301", 5, 1.0),
                   ("555", 5, 2.0)]
    twice = versions.merge_into_snapshot(once, records)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_lateness_profile(feed):
    got = {r["lateness_days"]: (r["records"], r["payloads"])
           for r in versions.lateness_profile(parse_feed(feed).lines).collect()}
    assert got == {0: (7, 5)}


def test_feed_partner_daily_uses_current_versions(feed):
    from comanda.model import PARTNERS
    cur = versions.current_versions(parse_feed(feed).lines)
    got = {(r["partner"]): (r["pax"], r["net"]) for r in versions.feed_partner_daily(cur, PARTNERS).collect()}
    assert close(got["Tche"][0], 3 + 1 + 2.5 + 1) and close(got["Tche"][1], 30 + 10 + 12.9 + 10)

"""Feed streams: restart from the checkpoint without loss or repeats, and
versions applied in order of fetch, whatever order they land in.

Every payload below is made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comanda.model import PARTNERS, SALES_FEED_SCHEMA
from comanda.operators import versions
from comanda.plans.feed_ingest import ingested_lines
from comanda.sources import tables
from comanda.sources.editions import Editions
from comanda.sources.feed import parse_feed
from comanda.streaming import feed as streams
from tests.util import rows

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def rec(conta, day, cat, qty, net):
    return {"conta": conta, "Empresa": "U1", "Ano": 2026, "Mes": 1, "Dia": day, "Data": f"2026-01-{day:02d}",
            "Categoria": cat, "QTD": qty, "TotalLiq": net, "servico": round(net / 10, 2)}


FETCHES = [
    (1, T0, 200, json.dumps([rec(1, 10, "Tche", 2, 100.0), rec(1, 10, "Bebidas", 1, 9.9)])),
    (2, T0 + dt.timedelta(hours=10), 200, json.dumps([rec(1, 10, "Tche", 3, 150.0)])),
    (3, T0 + dt.timedelta(hours=11), 503, "<html>busy</html>"),
    (4, T0 + dt.timedelta(hours=12), 200, json.dumps([rec(2, 3, "Prime", 4, 400.0), rec(0, 10, "Outros", 1, 1.0)])),
    (5, T0 + dt.timedelta(days=1), 200, json.dumps([rec(2, 3, "Prime", 5, 500.0), rec(3, 11, "Laçador", 1, 80.0)])),
    (6, T0 + dt.timedelta(days=1, hours=1), 200, '[{"conta": 9'),
]


def land(spark, folder, fetches, name):
    """Write fetches as one Parquet file in the landing folder."""
    df = spark.createDataFrame(fetches, SALES_FEED_SCHEMA).coalesce(1)
    tmp = os.path.join(folder, f"_staging_{name}")
    df.write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="comanda-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing


def test_landing_survives_restart_without_loss_or_repeats(spark, folders):
    root, landing = folders
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    land(spark, landing, FETCHES[:2], "a")
    land(spark, landing, FETCHES[2:3], "b")
    q = streams.start_feed_landing(streams.feed_stream(spark, landing, max_files_per_trigger=1), out, ck)
    streams.run_to_end(q)
    land(spark, landing, FETCHES[3:], "c")
    q = streams.start_feed_landing(streams.feed_stream(spark, landing, max_files_per_trigger=1), out, ck)
    streams.run_to_end(q)
    q = streams.start_feed_landing(streams.feed_stream(spark, landing, max_files_per_trigger=1), out, ck)
    streams.run_to_end(q)
    batch = parse_feed(spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA))
    assert rows(streams.landed_lines(spark, out)) == rows(batch.lines)
    quarantine = rows(streams.landed_quarantine(spark, out), "kind", "feed_id")
    assert quarantine == [("payload", 3), ("payload", 6)]


def test_partner_daily_ignores_older_versions_landing_late(spark, folders):
    root, landing = folders
    out, ck = os.path.join(root, "deltas"), os.path.join(root, "ck")
    # The newest version of check 2 lands first, the older one afterwards.
    order = [FETCHES[4], FETCHES[0], FETCHES[1], FETCHES[3], FETCHES[2]]
    for i, f in enumerate(order):
        land(spark, landing, [f], f"f{i}")
    q = streams.start_partner_daily(streams.feed_stream(spark, landing, max_files_per_trigger=1), out, ck)
    streams.run_to_end(q)
    got = rows(streams.partner_daily_view(spark, out))
    current = versions.current_versions(parse_feed(spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA)).lines)
    assert got == rows(versions.feed_partner_daily(current, PARTNERS))
    assert ("U1", 2026, 1, 3, "Prime", 5.0, 500.0) in got
    # A newer version without the partner takes the old figures back; a version appended twice counts once.
    gone = (7, T0 + dt.timedelta(days=2), 200, json.dumps([rec(2, 3, "Bebidas", 1, 5.0)]))
    for i in range(2):
        land(spark, landing, [gone], f"gone{i}")
    land(spark, landing, [FETCHES[4]], "again")
    streams.run_to_end(streams.start_partner_daily(streams.feed_stream(spark, landing, max_files_per_trigger=1), out, ck))
    assert rows(streams.partner_daily_view(spark, out)) == [r for r in got if r[4] != "Prime"]


def test_partner_daily_is_an_empty_table_before_anything_lands(spark, folders):
    root, landing = folders
    streams.run_to_end(streams.start_partner_daily(streams.feed_stream(spark, landing), f"{root}/deltas", f"{root}/ck"))
    assert streams.partner_daily_view(spark, f"{root}/deltas").collect() == []


def test_current_check_lines_view_after_each_trigger(spark, folders, lines):
    root, landing = folders
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    land(spark, landing, FETCHES[:1], "a")
    streams.run_to_end(streams.start_feed_landing(streams.feed_stream(spark, landing), out, ck))
    first = streams.current_check_lines(lines, streams.landed_lines(spark, out))
    assert first.count() == lines.count() + 2
    land(spark, landing, FETCHES[1:2], "b")
    streams.run_to_end(streams.start_feed_landing(streams.feed_stream(spark, landing), out, ck))
    second = streams.current_check_lines(lines, streams.landed_lines(spark, out))
    assert second.count() == lines.count() + 1


def test_fetches_of_one_file_are_parsed_by_as_many_tasks_as_they_need(spark, folders, monkeypatch):
    root, landing = folders
    monkeypatch.setattr(tables, "FETCHES_PER_TASK", 4)
    fetches = [(n, T0 + dt.timedelta(minutes=n), 200, json.dumps([rec(n, 10, "Tche", 1, 1.0)])) for n in range(100)]
    land(spark, landing, fetches, "a")
    updated = Editions(spark, f"{root}/tables")
    streams.run_to_end(streams.start_line_updates(streams.feed_stream(spark, landing), updated, f"{root}/ck"))
    stored = ingested_lines(spark, f"{root}/tables/ingest")
    assert stored.count() == 100 and len(stored.inputFiles()) > 15
    most = max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect())
    assert most <= 12

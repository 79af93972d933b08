"""Tables published month by month: what a run touches, what it leaves alone, and what a failure leaves behind.

Every payload below is made up for the test.
"""

import datetime as dt
import json

import pytest

from comanda.model import CHECK_LINES_SCHEMA, SALES_FEED_SCHEMA
from comanda.operators import versions
from comanda.plans import feed_ingest
from comanda.sources.editions import Editions
from comanda.sources.feed import parse_feed
from comanda.streaming import feed as streams

T0 = dt.datetime(2026, 2, 5, 12, 0, 0)


def rec(conta, net, month=1, year=2026, cat="Tche", company="U1"):
    return {"conta": conta, "Empresa": company, "Ano": year, "Mes": month, "Dia": 5, "Categoria": cat, "QTD": 1, "TotalLiq": net}


def fetch(number, *records):
    return number, T0 + dt.timedelta(hours=number), 200, json.dumps(records)


FETCHES = [
    fetch(1, rec(1, 10.0), rec(1, 5.0, cat="Bebidas"), rec(2, 7.0, month=None)),
    fetch(2, rec(1, 12.0), rec(9, 1.0, year=2025, month=12)),
    fetch(3, rec(4, 3.0, month=2), rec(5, 3.0, company=None)),
    (4, T0, 200, "[1"),
]


@pytest.fixture()
def tables(spark, tmp_path):
    snapshot = spark.createDataFrame([
        ("1", "U1", 2026, 1, 5, None, "Tche", 9.0, 99.0, 9.9), ("8", "U1", 2026, 1, 5, None, "Prime", 1.0, 1.0, 0.0),
        ("1", "U1", 2025, 11, 5, None, "Tche", 1.0, 10.0, 1.0), ("7", "U2", None, None, 5, None, "Tche", 2.0, 2.0, 2.0),
        ("7", "U2", None, None, 5, None, "Tche", 2.0, 2.0, 2.0)], CHECK_LINES_SCHEMA)
    snapshot.write.parquet(str(tmp_path / "lines"))
    return Editions(spark, str(tmp_path / "tables"), {"check_lines": str(tmp_path / "lines")})


def lines(tables):
    return sorted(map(tuple, tables.table("check_lines", CHECK_LINES_SCHEMA).collect()), key=repr)


def merged(spark, tables, fetches):
    snapshot = spark.read.schema(CHECK_LINES_SCHEMA).parquet(tables.bases["check_lines"])
    records = parse_feed(spark.createDataFrame(fetches, SALES_FEED_SCHEMA)).lines
    return sorted(map(tuple, versions.merge_into_snapshot(snapshot, records).collect()), key=repr)


def test_only_touched_months_are_rewritten_and_replays_change_nothing(spark, tables):
    feed = spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA)
    feed_ingest.upsert(tables, feed)
    assert lines(tables) == merged(spark, tables, FETCHES)
    edition = tables.newest()
    assert set(edition["check_lines"]) == {(2026, 1), (2025, 12), (2026, 2), (2026, None)}
    feed_ingest.upsert(tables, feed)
    feed_ingest.upsert(tables, feed.where("feed_id = 1"))
    assert tables.newest() == edition
    assert [r.feed_id for r in feed_ingest.set_aside(tables).collect()] == [4]


def test_the_table_is_current_after_every_trigger_in_any_order(spark, tables, tmp_path):
    landing = str(tmp_path / "landing")
    for so_far in ([FETCHES[1]], [FETCHES[1], FETCHES[0]], [FETCHES[1], FETCHES[0], FETCHES[3], FETCHES[2]]):
        spark.createDataFrame(so_far[-2:], SALES_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = streams.feed_stream(spark, landing, max_files_per_trigger=1)
        streams.run_to_end(streams.start_line_updates(stream, tables, str(tmp_path / "checkpoint")))
        assert lines(tables) == merged(spark, tables, so_far)


def test_a_failed_run_leaves_the_tables_as_they_were(spark, tables, monkeypatch):
    feed = spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA)
    feed_ingest.refresh(tables, feed.where("feed_id = 1"))
    before, edition = lines(tables), tables.newest()
    stage = tables.stage
    monkeypatch.setattr(tables, "stage", lambda name, df: 1 / 0 if name == "scorecards" else stage(name, df))
    with pytest.raises(ZeroDivisionError):
        feed_ingest.refresh(tables, feed)
    assert lines(tables) == before and tables.newest() == edition


def test_refresh_reports_changes_and_keeps_scorecards_of_all_months(spark, tables):
    feed = spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA)
    first = {(r.company, r.year, r.month, r.partner): tuple(r)[4:] for r in feed_ingest.refresh(tables, feed).collect()}
    assert len(first) == 3 * 4
    assert first["U1", 2026, 1, "Tche"] == (False, 108.9, 12.0, 99.0, 12.0, 9.0, 1.0)
    assert first["U1", 2026, 2, "Tche"] == (True, None, 3.0, None, 3.0, None, 1.0)
    all_lines = tables.table("check_lines", CHECK_LINES_SCHEMA)
    expected = feed_ingest.scorecards(all_lines)
    stored = tables.table("scorecards", expected.schema)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))
    edition = tables.newest()
    for row in feed_ingest.refresh(tables, feed).collect():
        assert not row.is_new and row.check_gross_before == row.check_gross_after == first[row.company, row.year, row.month, row.partner][2]
    assert tables.newest() == edition


def test_untouched_months_are_not_read(spark, tables):
    feed_ingest.upsert(tables, spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA))
    assert tables.table("check_lines", CHECK_LINES_SCHEMA, [(2026, 2)]).count() == 1
    files = tables.table("check_lines", CHECK_LINES_SCHEMA, [(2026, 2)]).inputFiles()
    assert sum("year=" in f for f in files) == sum("year=2026/month=2" in f for f in files) > 0


def test_groups_are_replaced_in_one_shuffle(spark, tables):
    snapshot = tables.table("check_lines", CHECK_LINES_SCHEMA)
    current = versions.current_versions(parse_feed(spark.createDataFrame(FETCHES, SALES_FEED_SCHEMA)).lines).localCheckpoint()
    replaced = versions.replace_groups_by_day(snapshot, current)
    assert replaced._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(repr, replaced.collect())) == sorted(map(repr, versions.replace_groups(snapshot, current).collect()))

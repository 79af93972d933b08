"""Inputs that are odd, broken or laid out otherwise must lose no record.

The payloads, workbooks and sales below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from comanda import jobs
from comanda.model import CHECK_LINES_SCHEMA, DAILY_TARGETS_SCHEMA, SALES_FEED_SCHEMA
from comanda.operators import checks, forecast
from comanda.sources.feed import parse_feed
from comanda.sources.payloads import scan_sales_json
from comanda.sources.workbooks import scan_targets_workbooks

RECORD = '{"conta": 7, "Empresa": "U1", "Ano": 2026, "Mes": 1, "Dia": 2, "Categoria": "Tche", "QTD": 2, "TotalLiq": 20.5, "servico": null}'
WHOLE = [f"[{RECORD}]", f"\n\t [{RECORD}]\r\n", f" [{RECORD},{RECORD}] "]
BROKEN = [f"[{RECORD}][{RECORD}]", f"[{RECORD}] oops", f"[{RECORD}", "", f'[{RECORD}],"end":true,"x":1', f'[{RECORD}],"c":3',
          f'[{RECORD}],"end":true}}oops', f"[{RECORD}],[{RECORD}]", f"[{RECORD}],1]"]


def _feed(spark, bodies):
    return spark.createDataFrame([(i, dt.datetime(2026, 1, 3, 0, i), 200, b) for i, b in enumerate(bodies)], SALES_FEED_SCHEMA)


def test_feed_bodies_are_read_whole_or_set_aside(spark):
    parsed = parse_feed(_feed(spark, WHOLE + BROKEN))
    assert sorted(r.feed_id for r in parsed.lines.collect()) == [0, 1, 2, 2]
    assert sorted(r.feed_id for r in parsed.bad_payloads.collect()) == list(range(3, 3 + len(BROKEN)))


def test_numbers_that_fit_no_column_are_set_aside(spark):
    large = [RECORD.replace('"TotalLiq": 20.5', f'"TotalLiq": {n}') for n in ("1e15", '"100000000000000.5"', "99999999999999.5")]
    parsed = parse_feed(_feed(spark, [f"[{','.join(large)}]", f"[{RECORD.replace('2026', '20260000000')}]"]))
    assert [(r.feed_id, r.record_no, float(r.net)) for r in parsed.lines.collect()] == [(0, 2, 99999999999999.5)]
    assert sorted((r.feed_id, r.record_no, r.reason) for r in parsed.bad_records.collect()) == [
        (0, 0, "TotalLiq is too large"), (0, 1, "TotalLiq is too large"), (1, 0, "Ano is too large")]


def test_json_files_are_read_whole_or_fail(spark, tmp_path):
    for i, text in enumerate(WHOLE):
        (tmp_path / f"good{i}.json").write_text(text)
    assert [(r.check_id, float(r.net)) for r in scan_sales_json(spark, str(tmp_path)).collect()] == [("7", 20.5)] * 4
    for i, text in enumerate(BROKEN):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "bad.json").write_text(text)
        with pytest.raises(Exception, match="bad.json"):
            scan_sales_json(spark, str(tmp_path / str(i))).collect()


def test_workbooks_without_the_sheet_fail(spark, tmp_path):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        book.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheets/></workbook>')
    (tmp_path / "empty.xlsx").write_bytes(data.getvalue())
    with pytest.raises(Exception, match="empty.xlsx: no sheet"):
        scan_targets_workbooks(spark, str(tmp_path)).collect()


def test_streams_read_a_folder_of_part_files_and_resume(spark, small_dir, tmp_path):
    single = sorted(map(repr, jobs.sales_feed_stream(spark, small_dir).collect()))
    folder = tmp_path / "sales_feed.parquet"
    feed = jobs.feed_of(spark, small_dir)
    feed.where("feed_id % 2 = 0").repartition(3).write.parquet(str(folder))
    state = str(tmp_path / "state")
    first = jobs.sales_feed_stream(spark, str(tmp_path), state).count()
    feed.where("feed_id % 2 = 1").write.mode("append").parquet(str(folder))
    both = sorted(map(repr, jobs.sales_feed_stream(spark, str(tmp_path), state).collect()))
    assert 0 < first < len(both) and both == single


def test_an_empty_feed_gives_empty_tables(spark, tmp_path):
    _feed(spark, []).write.parquet(str(tmp_path / "sales_feed.parquet"))
    assert jobs.sales_feed_ingest(spark, str(tmp_path)).count() == 0


def test_hot_lines_are_shuffled_under_a_salted_key(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = checks.partner_check_lines(jobs.lines_of(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(_key") == 1 and "Exchange hashpartitioning(cast(cold_key" in plan


def test_forecast_of_a_company_open_for_two_weeks(spark):
    days = [dt.date(2025, 3, 18) + dt.timedelta(days=i) for i in range(14)]
    lines = [(str(d), "U1", d.year, d.month, d.day, str(d), "Tche", 10.0, 100.0, 0.0) for d in days]
    found = forecast.daily_pax_forecast(spark.createDataFrame(lines, CHECK_LINES_SCHEMA), spark.createDataFrame([], DAILY_TARGETS_SCHEMA))
    assert {r.forecast_pax for r in found.where("partner = 'Tche'").collect()} == {10.0}

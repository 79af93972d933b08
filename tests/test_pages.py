"""Both dashboard pages: every table against its own operator, and the printed lines against plain formatting."""

import os
from dataclasses import fields

import pytest

from comanda import jobs
from comanda.__main__ import main
from comanda.functions import formats
from comanda.model import PARTNERS, Selection
from comanda.operators import categories, crosstab, filters, partners, printed, targets
from comanda.plans import pages
from tests.util import rows

SELECTIONS = [Selection(), Selection(years=[2025], months=["Março", "Dezembro"], days=[3, 9, 31], categories=["Laçador", "Bebidas"]), Selection(companies=[])]


@pytest.mark.parametrize("sel", SELECTIONS)
def test_side_tables_equal_their_operators(spark, small_dir, tmp_path, sel):
    lines, goals = jobs.lines_of(spark, small_dir), filters.filter_targets(jobs.targets_of(spark, small_dir), sel)
    jobs.partner_page_report(spark, small_dir, sel, str(tmp_path / "p"))
    jobs.category_page_report(spark, small_dir, sel, str(tmp_path / "c"))
    sales = filters.filter_partner_sales(lines, sel)
    summary = categories.category_summary(of_page := filters.filter_category_sales(lines, sel))
    expected = {
        "p": {"scorecard": partners.partner_scorecard(sales), "gross_total": partners.gross_total(sales), "addon_mix": partners.addon_mix(sales),
              "pivot_qty": crosstab.pivot_partner_qty(sales), "pivot_net": crosstab.pivot_partner_net(sales),
              "target_vs_actual": targets.target_vs_actual(sales, goals)},
        "c": {"summary": summary, "net_service_totals": categories.net_service_totals(of_page), "revenue_series": categories.category_revenue_series(summary),
              "pivot_qty": crosstab.pivot_category_qty(of_page), "pivot_net": crosstab.pivot_category_net(of_page),
              "daily_trend": crosstab.daily_trend(of_page), "weekday_sales": crosstab.weekday_sales(of_page)}}
    assert [set(tables) for tables in expected.values()] == [{f.name for f in fields(page)} for page in (pages.PartnerPage, pages.CategoryPage)]
    for page, tables in expected.items():
        for name, table in tables.items():
            assert rows(spark.read.parquet(str(tmp_path / page / name))) == rows(table), name


def lines_by_table(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.table_name, r.line_no)):
        found.setdefault(r.table_name, []).append((r.line_no, r.label, r.cells))
    return found


def test_printed_crosstabs(spark, small_dir):
    found = lines_by_table(jobs.daily_crosstabs_formatted(spark, small_dir))
    assert set(found) == set(printed.CROSSTABS)
    for name, fmt in printed.CROSSTABS.items():
        long = getattr(jobs, name)(spark, small_dir).withColumn("text", fmt("value")).collect()
        text = {(r.category, r.day, r.row_total, r.col_total): r.text for r in long}
        days = sorted({r.day for r in long if r.day is not None})
        expected = [("Categoria", [*map(str, days), "Total"])]
        for category in [*sorted({r.category for r in long if r.category is not None}), None]:
            margin = category is None
            expected.append((category or "Total", [text[category, day, margin, day is None] for day in [*days, None]]))
        assert found[name] == [(i, *line) for i, line in enumerate(expected)]


def test_a_category_named_total_stays_apart(spark, lines):
    named = lines.replace({"Outros": "Total"}, subset="category")
    found = lines_by_table(printed.printed_crosstabs(named, named))["pivot_category_qty"]
    assert [label for _, label, _ in found][-2:] == ["Total", "Total"] and found[-2][2] != found[-1][2]
    nothing = named.limit(0)
    assert printed.printed_crosstabs(nothing, nothing).collect() == []


def test_printed_pages_from_the_command_line(spark, small_dir, tmp_path):
    out = str(tmp_path / "printed")
    assert main(["run", "printed_pages", small_dir, out, "--year", "2025", "--month", "Dezembro"]) == 0
    found = lines_by_table(spark.read.parquet(out))
    assert found == lines_by_table(jobs.printed_pages(spark, small_dir))
    sel = Selection(years=[2025], months=["Dezembro"])
    sales = filters.filter_partner_sales(jobs.lines_of(spark, small_dir), sel)
    goals = filters.filter_targets(jobs.targets_of(spark, small_dir), sel)
    card = {r.partner: list(r[1:]) for r in partners.scorecard_formatted(partners.partner_scorecard(sales)).collect()}
    assert found["partner_scorecard"] == [(i, p, card[p]) for i, p in enumerate(PARTNERS, 1)]
    mix = partners.addon_mix(sales).select("partner", "category", formats.fmt_brl("net"), formats.fmt_pct("mix_pct")).collect()
    mix.sort(key=lambda r: (PARTNERS.index(r.partner), r.category))
    assert found["addon_mix"] == [(i, r[0], list(r[1:])) for i, r in enumerate(mix, 1)]
    summary = sorted(categories.summary_formatted(categories.category_summary(sales)).collect())
    assert found["category_summary"] == [(r.position, r.category, [r.net_text, r.share_text]) for r in summary]
    assert summary[-1].is_total and [r.category for r in summary[:-1]] == sorted(r.category for r in summary[:-1])
    report = {(r.category, r.block): r for r in targets.target_vs_actual_formatted(targets.target_vs_actual(sales, goals)).collect()}
    blocks = ["1 a 8", "9 a 15", "16 a 23", "24 a 31", "Total"]
    assert found["target_vs_actual"] == [
        (i, c, [text for b in blocks for text in (report[c, b].target_text, report[c, b].actual_text, report[c, b].attainment_text)])
        for i, c in enumerate(sorted({c for c, _ in report}), 1)]
    assert found["gross_total"] == [(1, "Total", [partners.gross_total(sales).first().label])]
    totals = categories.net_service_totals(sales).select(formats.fmt_int_br("net"), formats.fmt_int_br("service")).first()
    assert found["net_service_totals"] == [(1, "Total", list(totals))]
    assert not os.path.exists(f"{out}/scorecard")

"""Forecast against brute force, approximate distinct counts against exact ones,
quality rules on made-up rows, and the page jobs against the single operators."""

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
import os
import tempfile

from comanda.model import CHECK_LINES_SCHEMA, DAILY_TARGETS_SCHEMA, PARTNERS, Selection
from comanda.operators import categories, filters, forecast, partners, quality
from comanda.plans import pages
from tests.util import close, rows


def test_forecast_matches_brute_force(spark):
    # Invented sales: one company, two partners, eight weeks of history up to 2025-03-31.
    lines, history = [], collections.defaultdict(float)
    day = dt.date(2025, 1, 20)
    i = 0
    while day <= dt.date(2025, 3, 31):
        for p in ("Tche", "Prime"):
            if (day.toordinal() + len(p)) % 3:
                q = float((day.day * len(p)) % 7 + 1)
                lines.append((str(i), "U1", day.year, day.month, day.day, day.isoformat(), p, q, 10.0 * q, 1.0))
                i += 1
                if day >= dt.date(2025, 4, 1) - dt.timedelta(weeks=8):
                    history[(p, day.weekday())] += q
        day += dt.timedelta(days=1)
    lines.append(("x", "U1", 2025, 2, 30, "n/d", "Tche", 99.0, 1.0, 0.0))  # not a real date: ignored
    targets = [("U1", 2025, "Abril", 1, "Tche", "4.5"), ("U1", 2025, "Abril", 1, "Tche", "1"),
               ("U1", 2025, "Abril", 31, "Tche", "9")]
    got = forecast.daily_pax_forecast(spark.createDataFrame(lines, CHECK_LINES_SCHEMA),
                                      spark.createDataFrame(targets, DAILY_TARGETS_SCHEMA))
    got_rows = {(r["partner"], r["sale_day"]): r for r in got.collect()}
    assert len(got_rows) == 30 * len(PARTNERS)
    for (p, d), r in got_rows.items():
        assert d.month == 4 and r["weekday_no"] == d.weekday()
        expected = Decimal(str(history[(p, d.weekday())] / 8)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert close(r["forecast_pax"], float(expected))
    assert close(got_rows[("Tche", dt.date(2025, 4, 1))]["current_target"], 5.5)
    assert got_rows[("Prime", dt.date(2025, 4, 1))]["current_target"] is None


def test_approx_distinct_checks_within_two_percent(spark, small_dir):
    from comanda.jobs import lines_of
    lines = lines_of(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    est = {(r["partner"], r["year"]): r["checks"] for r in partners.approx_distinct_checks_by_partner(lines).collect()}
    exact = collections.Counter()
    seen = set()
    for r in lines.filter(lines.category.isin(list(PARTNERS)) & lines.year.isNotNull()).select(
            "category", "year", "check_id").distinct().collect():
        exact[(r["category"], r["year"])] += 1
        seen.add(r)
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.02 * n, (k, est[k], n)


def test_sales_quality_rules(spark):
    # Made-up lines, one per rule, plus an exact copy.
    base = ("1", "A", 2025, 3, 3, "2025-03-03", "Tche", 1.0, 10.0, 1.0)
    data = [
        base, base,
        (None, "A", 2025, 3, 3, "2025-03-03", "Tche", 1.0, 10.0, 1.0),
        ("2", None, 2025, 13, None, "2025-03-04", "Outros", -1.0, 10.0, None),
        ("3", "A", 2025, 3, 3, "03/03/2025", None, 1.0, 10.0, 1.0),
    ]
    got = {r["rule"]: r["rows"] for r in quality.sales_quality_report(
        spark.createDataFrame(data, CHECK_LINES_SCHEMA)).collect()}
    assert got == {"null_check_id": 1, "null_company": 1, "null_calendar": 1, "month_out_of_range": 1,
                   "unparsed_date": 1, "date_mismatch": 0, "null_category": 1, "unlisted_category": 1,
                   "null_service": 1, "negative_qty": 1, "repeated_row": 1}


def test_targets_quality_rules(spark):
    # Made-up sheet rows.
    data = [("A", 2025, "Março", 3, "Tche", "2"), ("A", 2025, "Março", 3, "Tche", "2"),
            ("A", 2025, "Março", 3, "Tche", "3"), ("A", None, "marco", 0, "Bebidas", ""),
            ("A", 2025, "Abril", None, "Prime", "1,5"), ("A", 2025, "Abril", 4, "Prime", None)]
    got = {r["rule"]: r["rows"] for r in quality.targets_quality_report(
        spark.createDataFrame(data, DAILY_TARGETS_SCHEMA)).collect()}
    assert got == {"blank_target": 2, "unreadable_target": 1, "unknown_month_name": 1, "day_out_of_range": 2,
                   "null_year": 1, "non_partner_category": 1, "repeated_key": 2, "repeated_row": 1}


def test_page_jobs_equal_single_operators(spark, lines, target_rows):
    folder = tempfile.mkdtemp(prefix="comanda-pages-")
    lp, tp = os.path.join(folder, "lines"), os.path.join(folder, "targets")
    lines.write.parquet(lp)
    target_rows.write.parquet(tp)
    sel = Selection(years=[2025], months=["Março"])
    score = pages.run_partner_page(spark, lp, tp, os.path.join(folder, "p"), sel)
    march = filters.filter_partner_sales(lines, sel)
    assert rows(score) == rows(partners.partner_scorecard(march))
    assert rows(spark.read.parquet(os.path.join(folder, "p", "addon_mix"))) == rows(partners.addon_mix(march))
    summary = pages.run_category_page(spark, lp, os.path.join(folder, "c"), sel)
    assert rows(summary) == rows(categories.category_summary(filters.filter_category_sales(lines, sel)))

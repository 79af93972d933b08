"""Category page measures, cross-tabs and series on the hand-made sample."""

import pytest

from comanda.model import Selection
from comanda.operators import categories, crosstab, filters
from tests.util import by_key, close

MARCH = Selection(years=[2025], months=["Março"])


@pytest.fixture(scope="module")
def march(lines):
    return filters.filter_category_sales(lines, MARCH)


def test_category_summary_with_total_row(march):
    got = {(r["category"], r["is_total"]): r for r in categories.category_summary(march).collect()}
    expected = {"Bebidas": (4, 42, 2.6465), "Cozinha": (2, 60, 3.7807), "Extras": (1, 25, 1.5753),
                "Laçador": (6, 560, 35.2867), "Outros": (1, 10, 0.6301), "Prime": (3, 450, 28.3554),
                "Souvenir": (1, 40, 2.5205), "Tche": (5, 400, 25.2048)}
    for c, (q, n, s) in expected.items():
        r = got[(c, False)]
        assert close(r["qty"], q) and close(r["net"], n) and close(r["share_pct"], s)
    t = got[("Total", True)]
    assert close(t["qty"], 23) and close(t["net"], 1587) and t["share_pct"] == 100.0


def test_total_row_exists_without_rows(lines):
    empty = filters.filter_category_sales(lines, Selection(companies=[]))
    got = categories.category_summary(empty).collect()
    assert [(r["category"], r["qty"], r["net"]) for r in got] == [("Total", 0.0, 0.0)]


def test_total_row_adds_cent_rounded_nets(spark):
    from comanda.model import CHECK_LINES_SCHEMA
    rows = [("1", "A", 2025, 3, 1, "2025-03-01", "X", 1.0, 0.005, 0.0),
            ("2", "A", 2025, 3, 1, "2025-03-01", "Y", 1.0, 0.015, 0.0)]
    got = by_key(categories.category_summary(spark.createDataFrame(rows, CHECK_LINES_SCHEMA)), "category")
    assert close(got["Total"]["net"], 0.02, tol=1e-12)


def test_revenue_series_labels(march):
    got = by_key(categories.category_revenue_series(categories.category_summary(march)), "category")
    assert got["Total"]["label"] == "R$ 1,587.00"
    assert got["Laçador"]["label"] == "R$ 560.00"


def test_order_by_domain_puts_unlisted_last(march):
    got = categories.order_by_domain(categories.category_totals(march)).collect()
    assert [r["category"] for r in got][:3] == ["Laçador", "Tche", "Prime"]
    assert got[-1]["category"] == "Outros" and got[-1]["position"] is None


def test_net_service_totals(march):
    r = categories.net_service_totals(march).collect()[0]
    assert close(r["net"], 1587) and close(r["service"], 145.5)


def test_daily_trend_is_dense(march):
    got = crosstab.daily_trend(march)
    assert got.count() == 7 * 8
    assert close(sum(r["revenue"] for r in got.collect()), 1587)


def test_weekday_sales_drop_undated_lines(march):
    got = crosstab.weekday_sales(march).collect()
    assert len(got) == 3 * 7
    per_day = {}
    for r in got:
        per_day[r["weekday"]] = per_day.get(r["weekday"], 0) + r["revenue"]
    assert close(per_day["Segunda-feira"], 805) and close(per_day["Sábado"], 312)
    assert close(per_day["Domingo"], 410)


def test_pivot_partner_qty(lines):
    march = filters.filter_partner_sales(lines, MARCH)
    got = {(r["category"], r["day"]): r["value"] for r in crosstab.pivot_partner_qty(march).collect()}
    assert got[("Laçador", 3)] == 2 and got[("Laçador", 8)] == 0 and got[("Tche", 24)] == 5
    assert got[("Laçador", None)] == 6 and got[(None, 9)] == 4 and got[(None, None)] == 14
    assert len(got) == 3 * 4 + 3 + 4 + 1


def test_margins_equal_sums_of_cells(march):
    long = crosstab.pivot_category_net(march).collect()
    cells = [r for r in long if not r["row_total"] and not r["col_total"]]
    for r in long:
        if r["col_total"] and not r["row_total"]:
            assert close(r["value"], sum(c["value"] for c in cells if c["category"] == r["category"]))
        if r["row_total"] and not r["col_total"]:
            assert close(r["value"], sum(c["value"] for c in cells if c["day"] == r["day"]))
    grand = [r for r in long if r["row_total"] and r["col_total"]]
    assert len(grand) == 1 and close(grand[0]["value"], sum(c["value"] for c in cells))


def test_flag_totals_marks_non_zero_margins(lines):
    march = filters.filter_partner_sales(lines, MARCH)
    flagged = crosstab.flag_totals(crosstab.pivot_partner_qty(march)).collect()
    assert all(r["highlight"] == ((r["row_total"] or r["col_total"]) and r["value"] != 0) for r in flagged)


def test_filter_options_start_with_wildcard(lines):
    got = {}
    for r in categories.filter_options(lines).collect():
        got.setdefault(r["dimension"], {})[r["position"]] = r["value"]
    assert got["year"] == {0: "Todos", 1: "2025"}
    assert got["month"][3] == "Março" and len(got["month"]) == 13
    assert [got["day"][i] for i in range(1, 4)] == ["3", "8", "9"]
    assert got["company"] == {0: "Todos", 1: "A", 2: "B"}


def test_wide_crosstab(lines):
    march = filters.filter_partner_sales(lines, MARCH)
    wide = {r["category"]: r.asDict() for r in crosstab.crosstab_wide(crosstab.pivot_partner_qty(march)).collect()}
    assert wide["Laçador"] == {"category": "Laçador", "3": 2.0, "8": 0.0, "9": 4.0, "24": 0.0, "Total": 6.0}
    assert wide["Total"]["Total"] == 14.0 and set(wide) == {"Laçador", "Prime", "Tche", "Total"}

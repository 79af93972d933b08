"""Partner page measures on the hand-made sample (March 2025 selection)."""

import pytest

from comanda.model import Selection
from comanda.operators import checks, filters, partners
from tests.util import by_key, close

MARCH = Selection(years=[2025], months=["Março"])


@pytest.fixture(scope="module")
def march(lines):
    return filters.filter_partner_sales(lines, MARCH)


def test_scorecard_matches_hand_computed_values(march):
    got = by_key(partners.partner_scorecard(march), "partner")
    expected = {
        "Venda própria": (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        "Laçador": (2, 790, 65, 855, 560, 6, 142.5, 93.3333, 49.6372, 65.4971, 8.2278),
        "Tche": (3, 460, 46, 506, 400, 5, 101.2, 80, 29.3759, 79.0514, 10),
        "Prime": (4, 692, 70, 762, 450, 3, 254, 150, 44.2380, 59.0551, 10.1156),
    }
    cols = ("position", "check_net", "check_service", "check_gross", "own_net", "own_qty",
            "avg_ticket", "avg_price", "share_pct", "own_pct", "service_pct")
    assert set(got) == set(expected)
    for p, values in expected.items():
        for c, v in zip(cols, values):
            assert close(got[p][c], v), (p, c, got[p][c], v)


def test_shares_may_exceed_one_hundred(march):
    total = sum(r["share_pct"] for r in partners.partner_scorecard(march).collect())
    assert close(total, 123.2511, tol=1e-3)


def test_addon_mix_only_lists_pairs_that_occur(march):
    got = {(r["partner"], r["category"]): (r["net"], r["mix_pct"]) for r in partners.addon_mix(march).collect()}
    expected = {("Laçador", "Bebidas"): (30, 3.5088), ("Laçador", "Souvenir"): (40, 4.6784),
                ("Tche", "Cozinha"): (60, 11.8577), ("Prime", "Bebidas"): (42, 5.5118)}
    assert set(got) == set(expected)
    for k, (net, pct) in expected.items():
        assert close(got[k][0], net) and close(got[k][1], pct)


def test_gross_total_adds_net_and_service_of_listed_lines(march):
    row = partners.gross_total(march).collect()[0]
    assert close(row["gross"], 1722.5)
    assert row["label"] == "1.722"


def test_company_filter_splits_reused_check_ids(lines):
    only_a = filters.filter_partner_sales(lines, Selection(companies=["A"], years=[2025], months=["Março"]))
    got = by_key(partners.partner_scorecard(only_a), "partner")
    assert close(got["Laçador"]["check_gross"], 815)


def test_wildcard_beside_values_equals_no_filter(lines):
    a = partners.partner_scorecard(filters.filter_partner_sales(
        lines, Selection(companies=["Todos", "A"], years=[2025], months=["Março"])))
    b = partners.partner_scorecard(filters.filter_partner_sales(lines, MARCH))
    assert sorted(a.collect()) == sorted(b.collect())


def test_empty_list_selects_nothing_and_keeps_four_zero_rows(lines):
    none = filters.filter_partner_sales(lines, Selection(companies=[]))
    got = partners.partner_scorecard(none).collect()
    assert len(got) == 4
    assert all(r["check_gross"] == 0 and r["share_pct"] == 0 for r in got)


def test_service_rate_is_null_when_net_is_zero_under_positive_gross(spark):
    from comanda.model import CHECK_LINES_SCHEMA
    rows = [("9", "A", 2025, 3, 1, "2025-03-01", "Tche", 1.0, 0.0, 5.0)]
    got = partners.partner_scorecard(spark.createDataFrame(rows, CHECK_LINES_SCHEMA))
    tche = by_key(got, "partner")["Tche"]
    assert tche["service_pct"] is None
    assert close(tche["own_pct"], 0.0)


def test_partner_check_lines_credit_whole_checks(march):
    got = checks.partner_check_lines(march)
    counts = {r["partner"]: r["count"] for r in got.groupBy("partner").count().collect()}
    # Laçador: check 1 (3 lines) + check 2 (4 lines, across two companies).
    assert counts == {"Laçador": 7, "Prime": 5, "Tche": 2}


def test_check_summary_counts_companies_and_partners(march):
    got = by_key(checks.check_summary(march), "check_id")
    assert got["2"]["companies"] == 2 and got["2"]["lines"] == 4
    assert got["1"]["partners"] == ["Laçador", "Prime"]
    assert got[None]["partners"] == ["Prime"] and close(got[None]["gross"], 344)
    assert got["4"]["partners"] == []


def test_partner_overlap_counts_shared_checks(march):
    got = {(r["partner_a"], r["partner_b"]): (r["checks"], r["gross"])
           for r in checks.partner_overlap(march).collect()}
    assert len(got) == 6
    assert got[("Laçador", "Prime")][0] == 1 and close(got[("Laçador", "Prime")][1], 418)
    assert got[("Venda própria", "Tche")] == (0, 0.0)


def test_by_period_forms_checks_inside_each_period(lines):
    got = partners.partner_scorecard(lines.dropna(subset=["company", "year", "month"]),
                                     keys=("company", "year", "month"))
    a_april = {r["partner"]: r for r in got.collect() if r["company"] == "A" and r["month"] == 4}
    assert close(a_april["Laçador"]["check_gross"], 990)
    assert got.count() == 4 * 3


def test_scorecard_as_printed(march):
    got = by_key(partners.scorecard_formatted(partners.partner_scorecard(march)), "partner")
    nbsp = "\u00a0"
    assert got["Laçador"]["check_gross_text"] == "855"
    assert got["Laçador"]["avg_ticket_text"] == f"R${nbsp}142,50"
    assert got["Laçador"]["avg_price_text"] == f"R${nbsp}93,33"
    assert got["Laçador"]["share_text"] == "49.64%" and got["Laçador"]["service_text"] == "8.23%"
    assert got["Venda própria"]["own_net_text"] == f"R${nbsp}0,00" and got["Venda própria"]["own_text"] == "0.00%"


def test_by_week_forms_checks_inside_each_week(lines):
    import datetime as dt
    got = {(r["company"], r["week_start"], r["partner"]): r for r in partners.partner_scorecard_by_week(lines).collect()}
    first_week = dt.date(2025, 3, 3)
    assert close(got[("A", first_week, "Laçador")]["check_gross"], 815)
    # The null check's Bebidas line falls in the next week, so it is not credited here.
    assert close(got[("A", first_week, "Prime")]["check_gross"], 748)
    assert all(k[1].weekday() == 0 for k in got)

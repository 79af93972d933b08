"""Targets against actuals on the hand-made sample."""

from comanda.model import Selection
from comanda.operators import filters, targets
from tests.util import close

MARCH = Selection(years=[2025], months=["Março"])


def report(lines, target_rows, sel):
    sales = filters.filter_partner_sales(lines, sel)
    goals = filters.filter_targets(target_rows, sel)
    return {(r["category"], r["block"]): r for r in targets.target_vs_actual(sales, goals).collect()}


def test_target_vs_actual_march(lines, target_rows):
    got = report(lines, target_rows, MARCH)
    assert len(got) == 15 and not any(c == "Tche" for c, _ in got)
    expected = {
        ("Laçador", "1 a 8"): (2, 2, 100, "green"),
        ("Laçador", "9 a 15"): (4.2, 4, 95.2381, "orange"),
        ("Laçador", "Total"): (6.2, 6, 96.7742, "orange"),
        ("Prime", "1 a 8"): (3.01, 3, 99.6678, "green"),
        ("Prime", "16 a 23"): (1, 0, 0, "red"),
        ("Prime", "Total"): (4.01, 3, 74.8130, "red"),
        ("Venda própria", "24 a 31"): (10, 0, 0, "red"),
        ("Venda própria", "Total"): (10, 0, 0, "red"),
    }
    for k, (t, a, pct, band) in expected.items():
        r = got[k]
        assert close(r["target"], t) and close(r["actual"], a) and close(r["attainment_pct"], pct), k
        assert r["band"] == band
    rest = [r for k, r in got.items() if k not in expected]
    assert len(rest) == 7 and all((r["target"], r["actual"], r["attainment_pct"], r["band"]) == (0, 0, 0, "red")
                                  for r in rest)
    positions = {b: got[("Laçador", b)]["position"] for b in ("1 a 8", "9 a 15", "16 a 23", "24 a 31", "Total")}
    assert positions == {"1 a 8": 1, "9 a 15": 2, "16 a 23": 3, "24 a 31": 4, "Total": 5}


def test_zero_target_with_actuals_gives_null(lines, target_rows):
    got = report(lines, target_rows, Selection(years=[2025], months=["Abril"]))
    r = got[("Laçador", "1 a 8")]
    assert r["target"] == 0 and r["actual"] == 9 and r["attainment_pct"] is None and r["band"] is None


def test_without_targets_rows_come_from_actuals(lines, target_rows):
    got = report(lines, target_rows, Selection(years=[2025], months=["Março"], days=[24]))
    assert {c for c, _ in got} == {"Tche"}
    assert all(r["attainment_pct"] == 0 for r in got.values())


def test_complete_day_blocks_zero_fills_and_drops_other(lines):
    ba = targets.block_actuals(filters.filter_partner_sales(lines, MARCH))
    got = targets.complete_day_blocks(ba).collect()
    assert len(got) == 3 * 4 and all(r["block"] != "Outro" for r in got)


def test_typed_targets_read_only_plain_numbers(spark):
    from comanda.model import DAILY_TARGETS_SCHEMA
    raw = [("A", 2025, "Março", 1, "Tche", t) for t in ("118", "118.2", "-3", "118,2", "", None, "n/d", "-", " 7")]
    got = [float(r["target"]) for r in targets.typed_targets(spark.createDataFrame(raw, DAILY_TARGETS_SCHEMA)).collect()]
    assert got == [118.0, 118.2, -3.0, 0, 0, 0, 0, 0, 0]


def test_by_period_matches_single_period(lines, target_rows):
    all_periods = targets.target_attainment_by_period(lines, target_rows)
    a_march = {(r["category"], r["block"]): r["attainment_pct"]
               for r in all_periods.collect() if (r["company"], r["year"], r["month"]) == ("A", 2025, 3)}
    sel = Selection(companies=["A"], years=[2025], months=["Março"])
    single = {k: v["attainment_pct"] for k, v in report(lines, target_rows, sel).items()}
    assert a_march.keys() == single.keys()
    for k in single:
        assert close(a_march[k], single[k])


def test_wide_attainment(lines, target_rows):
    sales = filters.filter_partner_sales(lines, MARCH)
    goals = filters.filter_targets(target_rows, MARCH)
    wide = {r["category"]: r for r in targets.target_vs_actual_wide(targets.target_vs_actual(sales, goals)).collect()}
    assert len(wide["Laçador"]) == 1 + 15
    assert close(wide["Laçador"]["Total_attainment_pct"], 96.7742)


def test_target_coverage_against_brute_force(spark, target_rows):
    import calendar
    import datetime as dt

    from comanda.model import MONTHS, PARTNERS
    got = {(r["company"], r["year"], r["month"], r["day"], r["partner"]): r["weekday_no"]
           for r in targets.target_coverage(target_rows).collect()}
    raw = [tuple(r) for r in target_rows.collect()]
    periods = {(c, y, MONTHS.index(m) + 1) for c, y, m, _, _, _ in raw if c and y and m in MONTHS}
    present = {(c, y, MONTHS.index(m) + 1, d, cat) for c, y, m, d, cat, _ in raw if m in MONTHS}
    expected = {}
    for c, y, m in periods:
        for d in range(1, calendar.monthrange(y, m)[1] + 1):
            for p in PARTNERS:
                if (c, y, m, d, p) not in present:
                    expected[(c, y, m, d, p)] = dt.date(y, m, d).weekday()
    assert got == expected
    assert ("A", 2025, 3, 3, "Laçador") not in got and ("A", 2025, 3, 4, "Laçador") in got

"""Properties on random small tables: the scorecard equals a brute-force
computation, margins equal the sums of their cells, and the wildcard equals
no filter.  The rows are generated, not real sales."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comanda.model import ADDONS, CHECK_LINES_SCHEMA, PARTNERS, Selection
from comanda.operators import crosstab, filters, partners
from tests.util import close

CATEGORIES = list(PARTNERS) + list(ADDONS) + ["Outros", "laçador", None]
amount = st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100))
line = st.tuples(
    st.sampled_from(["1", "2", "3", "0", None]), st.sampled_from(["A", "B", None]),
    st.just(2025), st.sampled_from([3, 4]), st.one_of(st.none(), st.integers(1, 31)),
    st.just("2025-03-01"), st.sampled_from(CATEGORIES),
    st.one_of(st.none(), st.integers(-3, 9).map(float)), amount, amount)
tables = st.lists(line, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def s(values):
    """Sum skipping nulls, 0 when empty."""
    return sum(x for x in values if x is not None)


def brute_scorecard(rows):
    checks = collections.defaultdict(list)
    for r in rows:
        checks[r[0]].append(r)
    listed = set(PARTNERS) | set(ADDONS)
    gross = s(r[8] for r in rows if r[6] in listed) + s(r[9] for r in rows if r[6] in listed)
    out = {}
    for p in PARTNERS:
        credited = [r for ls in checks.values() if any(x[6] == p for x in ls) for r in ls]
        cn, cs = s(r[8] for r in credited), s(r[9] for r in credited)
        own_net, own_qty = s(r[8] for r in rows if r[6] == p), s(r[7] for r in rows if r[6] == p)
        cg = cn + cs
        out[p] = dict(check_net=cn, check_service=cs, check_gross=cg, own_net=own_net, own_qty=own_qty,
                      avg_ticket=cg / own_qty if own_qty > 0 else 0,
                      share_pct=cg / gross * 100 if gross > 0 else 0,
                      own_pct=own_net / cg * 100 if cg > 0 else 0)
    return out


@SETTINGS
@given(tables)
def test_scorecard_equals_brute_force(spark, data):
    got = {r["partner"]: r for r in partners.partner_scorecard(spark.createDataFrame(data, CHECK_LINES_SCHEMA)).collect()}
    for p, expected in brute_scorecard(data).items():
        for k, v in expected.items():
            assert close(got[p][k], v, tol=1e-6), (p, k, got[p][k], v)


@SETTINGS
@given(tables)
def test_margins_and_wildcard(spark, data):
    df = spark.createDataFrame(data, CHECK_LINES_SCHEMA)
    long = crosstab.pivot_category_net(df).collect()
    cells = [r for r in long if not r["row_total"] and not r["col_total"]]
    grand = [r for r in long if r["row_total"] and r["col_total"]]
    assert sum(1 for r in cells) == len({r["category"] for r in cells}) * len({r["day"] for r in cells})
    if cells:
        assert close(grand[0]["value"], sum(r["value"] for r in cells), tol=1e-6)
    a = filters.filter_partner_sales(df, Selection(companies=["Todos", "A"], months=["Todos"]))
    assert a.count() == df.count()

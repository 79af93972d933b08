"""Partner page measures: whole checks credited to each sales partner.

A partner is credited with every line of every check holding one of its
lines, other partners' lines included, so shares may add up to more than
100%.  All measures come from one per-check profile (see ``checks``) and one
small aggregate over it; the partner list turns into rows at the very end.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.formats import fmt_brl, fmt_int_br, fmt_pct
from comanda.functions.numeric import SCALE, from_units, guarded_ratio, sum0, sum_units, units
from comanda.model import DEFAULT_TAXONOMY, Taxonomy
from comanda.operators.checks import check_profile

SCORECARD_COLUMNS = (
    "partner", "position", "check_net", "check_service", "check_gross", "own_net", "own_qty",
    "avg_ticket", "avg_price", "share_pct", "own_pct", "service_pct",
)


def gross_total(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Net plus service over partner and add-on lines, each summed on its own; with its label."""
    listed = lines.filter(F.col("category").isin(list(tax.listed)))
    g = listed.agg((sum_units("net") + sum_units("service")).alias("gross"))
    return g.select(from_units("gross").alias("gross"), fmt_int_br(from_units("gross")).alias("label"))


def _partner_sums(profile: DataFrame, tax: Taxonomy, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: one row with every partner's check and own sums, plus the gross."""
    aggs = [
        (sum0("listed_net") + sum0("listed_service")).alias("gross"),
    ]
    for i in range(len(tax.partners)):
        has = F.col(f"p{i}_has")
        aggs += [
            sum0(F.when(has, F.col("net"))).alias(f"p{i}_check_net"),
            sum0(F.when(has, F.col("service"))).alias(f"p{i}_check_service"),
            sum0(f"p{i}_own_net").alias(f"p{i}_own_net"),
            sum0(f"p{i}_own_qty").alias(f"p{i}_own_qty"),
        ]
    grouped = profile.groupBy(*keys) if keys else profile
    return grouped.agg(*aggs)


def _unpivot_partners(sums: DataFrame, tax: Taxonomy, keys: Sequence[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(
            F.lit(p).alias("partner"),
            F.lit(i + 1).alias("position"),
            F.col(f"p{i}_check_net").alias("check_net"),
            F.col(f"p{i}_check_service").alias("check_service"),
            F.col(f"p{i}_own_net").alias("own_net"),
            F.col(f"p{i}_own_qty").alias("own_qty"),
        )
        for i, p in enumerate(tax.partners)
    ])
    return sums.select(*keys, "gross", F.inline(rows))


def partner_measures(sums_long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Scorecard columns from exact per-partner sums in units (one row per partner)."""
    amounts = sums_long.select(
        *keys, "partner", F.col("position").cast("int").alias("position"),
        from_units("check_net").alias("check_net"),
        from_units("check_service").alias("check_service"),
        from_units(F.col("check_net") + F.col("check_service")).alias("check_gross"),
        from_units("own_net").alias("own_net"),
        from_units("own_qty").alias("own_qty"),
        from_units("gross").alias("gross"))
    return amounts.select(
        *keys, "partner", "position", "check_net", "check_service", "check_gross", "own_net", "own_qty",
        guarded_ratio("check_gross", "own_qty").alias("avg_ticket"),
        guarded_ratio("own_net", "own_qty").alias("avg_price"),
        guarded_ratio("check_gross", "gross", 100.0).alias("share_pct"),
        guarded_ratio("own_net", "check_gross", 100.0).alias("own_pct"),
        guarded_ratio("check_service", "check_net", 100.0, guard="check_gross").alias("service_pct"),
    )


def partner_scorecard(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                      keys: Sequence[str] = ()) -> DataFrame:
    """One row per partner (per ``keys`` group): check and own totals, ticket, price, shares.

    With ``keys`` such as company, year and month, checks are formed inside
    each group, so a check's lines in other groups do not count.
    """
    return scorecard_from_profile(check_profile(lines, tax, keys), tax, keys)


def scorecard_from_profile(profile: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                           keys: Sequence[str] = ()) -> DataFrame:
    """The scorecard from an existing per-check profile (see ``checks.check_profile``)."""
    sums = _unpivot_partners(_partner_sums(profile, tax, keys), tax, keys)
    return partner_measures(sums, keys)


def scorecard_formatted(scorecard: DataFrame) -> DataFrame:
    """The scorecard as the partner page prints it: every figure as Brazilian-formatted text.

    Gross as a Brazilian integer, money as ``R$`` currency, shares as
    two-decimal percentages (a null percentage stays null).
    """
    return scorecard.select(
        "partner",
        fmt_int_br("check_gross").alias("check_gross_text"),
        fmt_brl("avg_ticket").alias("avg_ticket_text"),
        fmt_brl("avg_price").alias("avg_price_text"),
        fmt_brl("own_net").alias("own_net_text"),
        fmt_brl("check_service").alias("check_service_text"),
        fmt_pct("share_pct").alias("share_text"),
        fmt_pct("own_pct").alias("own_text"),
        fmt_pct("service_pct").alias("service_text"),
    )


def partner_scorecard_by_week(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The scorecard per company and week (weeks start on Monday), checks formed inside each week.

    The week comes from the line's year, month and day; lines whose parts form
    no date, or without a company, are left out.
    """
    ymd = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    day = F.when(F.col("year").between(1, 9999), F.try_to_date(ymd, "yyyy-MM-dd"))
    weekly = lines.withColumn("week_start", F.date_trunc("week", day).cast("date"))
    weekly = weekly.dropna(subset=["company", "week_start"])
    return partner_scorecard(weekly, tax, keys=("company", "week_start"))


def partner_check_totals(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    return partner_scorecard(lines, tax).select("partner", "check_net", "check_service", "check_gross")


def partner_own_totals(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Net and guests of each partner's own lines; no check grouping is needed."""
    aggs = []
    for i, p in enumerate(tax.partners):
        own = F.col("category") == F.lit(p)
        aggs += [sum0(F.when(own, units("net"))).alias(f"n{i}"), sum0(F.when(own, units("qty"))).alias(f"q{i}")]
    sums = lines.filter(F.col("category").isin(list(tax.partners))).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("partner"), from_units(f"n{i}").alias("own_net"), from_units(f"q{i}").alias("own_qty"))
        for i, p in enumerate(tax.partners)
    ])
    return sums.select(F.inline(rows))


def addon_mix(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Net of each add-on on a partner's checks and its share of that partner's check gross.

    Only (partner, add-on) pairs that occur on at least one check get a row.
    """
    return addon_mix_from_profile(check_profile(lines, tax, with_addons=True), tax)


def addon_mix_from_profile(profile: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The add-on mix from a per-check profile built ``with_addons``."""
    aggs = []
    for i in range(len(tax.partners)):
        has = F.col(f"p{i}_has")
        aggs += [
            (sum0(F.when(has, F.col("net"))) + sum0(F.when(has, F.col("service")))).alias(f"g{i}"),
        ]
        for j in range(len(tax.addons)):
            both = has & F.col(f"a{j}_has")
            aggs += [
                F.count_if(both).alias(f"c{i}_{j}"),
                sum0(F.when(both, F.col(f"a{j}_net"))).alias(f"m{i}_{j}"),
            ]
    sums = profile.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(p).alias("partner"),
            F.lit(a).alias("category"),
            F.col(f"c{i}_{j}").alias("checks"),
            F.col(f"m{i}_{j}").alias("net"),
            F.col(f"g{i}").alias("check_gross"),
        )
        for i, p in enumerate(tax.partners)
        for j, a in enumerate(tax.addons)
    ])
    long = sums.select(F.inline(rows)).filter(F.col("checks") > 0)
    amounts = long.select("partner", "category", from_units("net").alias("net"),
                          from_units("check_gross").alias("check_gross"))
    return amounts.select("partner", "category", "net",
                          guarded_ratio("net", "check_gross", 100.0).alias("mix_pct"))


def revenue_split(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY, counter_check: str = "0") -> DataFrame:
    """Partner revenue per company and month that adds up: each visit's other lines are divided among its partners.

    A visit shares company, check id and day.  Its partners divide what isn't theirs by their
    guests, or equally if there are none; without partners it belongs to partner null.  Lines
    without an id, and those of the counter check, are visits of their own and need no grouping.
    """
    period, amount = ["company", "year", "month"], F.coalesce(units("net"), F.lit(0)) + F.coalesce(units("service"), F.lit(0))
    single = F.col("check_id").isNull() | (F.col("check_id") == counter_check)
    own = [F.when(F.col("category") == p, x) for p in tax.partners for x in (amount, units("qty"), F.lit(1))]
    theirs = F.coalesce(F.col("category").isin(*tax.partners), F.lit(False))
    alone = lines.where(single).groupBy(*period, F.when(theirs, F.col("category")).alias("partner")).agg(F.sum(amount).alias("all"))
    alone = alone.select(*period, "partner", F.when(F.col("partner").isNotNull(), F.col("all")).otherwise(0).alias("own"),
                         F.when(F.col("partner").isNull(), F.col("all")).otherwise(0).cast("double").alias("shared"))
    visits = lines.where(~single).groupBy(*period, "day", "check_id").agg(
        F.coalesce(F.sum(F.when(~theirs, amount)), F.lit(0)).alias("other"), *[F.sum(x).alias(f"x{i}") for i, x in enumerate(own)])
    found = F.filter(F.array(*[F.struct(
        F.lit(p).alias("partner"), F.col(f"x{3 * i}").alias("own"), F.greatest(F.coalesce(f"x{3 * i + 1}", F.lit(0)), F.lit(0)).alias("guests"),
        F.col(f"x{3 * i + 2}").alias("lines")) for i, p in enumerate(tax.partners)]), lambda p: p["lines"] > 0)
    visits = visits.select(*period, "other", F.size(found).alias("n"), F.aggregate(found, F.lit(0).cast("long"), lambda a, p: a + p["guests"]).alias("all"),
                           F.explode_outer(found).alias("p"))
    part = F.when(F.col("n") == 0, 1.0).when(F.col("all") > 0, F.col("p.guests") / F.col("all")).otherwise(1.0 / F.greatest("n", F.lit(1)))
    split = visits.select(*period, "p.partner", F.coalesce("p.own", F.lit(0)).alias("own"), (F.col("other") * part).alias("shared"))
    sums = alone.union(split).groupBy(*period, "partner").agg(F.sum("own").alias("own"), (F.sum("shared") / SCALE).alias("shared_gross"))
    gross = from_units("own") + F.col("shared_gross")
    whole = F.sum(gross).over(Window.partitionBy(*period))
    return sums.select(*period, "partner", from_units("own").alias("own_gross"), "shared_gross", gross.alias("gross"), guarded_ratio(gross, whole, 100.0).alias("share_pct"))


def approx_distinct_checks_by_partner(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                                      rsd: float = 0.005) -> DataFrame:
    """Approximate distinct checks per partner and year (HyperLogLog++, null id counted once).

    Memory per group is fixed by ``rsd``, not by the number of checks, so it
    serves dashboards over any volume.
    """
    own = lines.filter(F.col("category").isin(list(tax.partners)) & F.col("year").isNotNull())
    est = own.groupBy(F.col("category").alias("partner"), "year").agg(
        F.approx_count_distinct("check_id", rsd).alias("non_null"),
        F.max(F.col("check_id").isNull().cast("int")).alias("has_null"),
    )
    return est.select(
        "partner", F.col("year").cast("int").alias("year"),
        (F.col("non_null") + F.col("has_null")).cast("bigint").alias("checks"),
    )


def scorecard_sql(keys: Sequence[str] = (), source: str = "check_lines") -> str:
    """Reference SQL (DuckDB dialect) of the scorecard over the view ``check_lines``.

    Written as a plain semi-join with sums in decimal(18,4); with ``keys``,
    checks are formed inside each group of the keys.
    """
    k = list(keys)
    kc = "".join(f"{c}, " for c in k)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in k) or "true"
    on = "".join(f" AND l.{c} = c.{c}" for c in k)

    def per(a: str) -> str:
        return "".join(f" AND {a}.{c} = p.{c}" for c in k)

    groups = f"SELECT DISTINCT {', '.join(k)} FROM lines" if k else "SELECT 1 AS one"
    pk = "".join(f"p.{c}, " for c in k)
    return f"""
WITH lines AS (
    SELECT {kc}check_id, category,
           CAST(qty AS DECIMAL(18,4)) AS qty,
           CAST(net AS DECIMAL(18,4)) AS net,
           CAST(service AS DECIMAL(18,4)) AS service
    FROM {source} AS src WHERE {notnull}),
groups AS ({groups}),
partners(partner, position) AS (
    VALUES ('Venda própria', 1), ('Laçador', 2), ('Tche', 3), ('Prime', 4)),
gross AS (
    SELECT {kc}coalesce(sum(net), 0) + coalesce(sum(service), 0) AS gross
    FROM lines
    WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime',
                       'Bebidas', 'Souvenir', 'Cozinha', 'Extras')
    {"GROUP BY " + ", ".join(k) if k else ""}),
credited_checks AS (
    SELECT DISTINCT {kc}check_id, category AS partner FROM lines
    WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')),
credited AS (
    SELECT {"".join(f"c.{c}, " for c in k)}c.partner, sum(l.net) AS check_net, sum(l.service) AS check_service
    FROM credited_checks c JOIN lines l ON l.check_id IS NOT DISTINCT FROM c.check_id{on}
    GROUP BY {"".join(f"c.{c}, " for c in k)}c.partner),
own AS (
    SELECT {kc}category AS partner, sum(net) AS own_net, sum(qty) AS own_qty
    FROM lines GROUP BY {kc}category),
t AS (
    SELECT {pk}pa.partner, pa.position,
           coalesce(cr.check_net, 0) AS check_net,
           coalesce(cr.check_service, 0) AS check_service,
           coalesce(cr.check_net, 0) + coalesce(cr.check_service, 0) AS check_gross,
           coalesce(o.own_net, 0) AS own_net,
           coalesce(o.own_qty, 0) AS own_qty,
           coalesce(g.gross, 0) AS gross
    FROM groups p CROSS JOIN partners pa
    LEFT JOIN credited cr ON cr.partner = pa.partner{per("cr")}
    LEFT JOIN own o ON o.partner = pa.partner{per("o")}
    LEFT JOIN gross g ON true{per("g")})
SELECT {kc}partner, position,
       CAST(check_net AS DOUBLE) AS check_net,
       CAST(check_service AS DOUBLE) AS check_service,
       CAST(check_gross AS DOUBLE) AS check_gross,
       CAST(own_net AS DOUBLE) AS own_net,
       CAST(own_qty AS DOUBLE) AS own_qty,
       CASE WHEN own_qty > 0 THEN CAST(check_gross AS DOUBLE) / CAST(own_qty AS DOUBLE) ELSE 0 END AS avg_ticket,
       CASE WHEN own_qty > 0 THEN CAST(own_net AS DOUBLE) / CAST(own_qty AS DOUBLE) ELSE 0 END AS avg_price,
       CASE WHEN gross > 0 THEN CAST(check_gross AS DOUBLE) / CAST(gross AS DOUBLE) * 100 ELSE 0 END AS share_pct,
       CASE WHEN check_gross > 0 THEN CAST(own_net AS DOUBLE) / CAST(check_gross AS DOUBLE) * 100 ELSE 0 END AS own_pct,
       CASE WHEN check_gross > 0 THEN
            CASE WHEN check_net = 0 THEN NULL
                 ELSE CAST(check_service AS DOUBLE) / CAST(check_net AS DOUBLE) * 100 END
            ELSE 0 END AS service_pct
FROM t
"""


PARTNER_SCORECARD_SQL = scorecard_sql()
PARTNER_SCORECARD_BY_PERIOD_SQL = scorecard_sql(("company", "year", "month"))
# Weeks start on Monday; lines whose year, month and day form no date are left out.
PARTNER_SCORECARD_BY_WEEK_SQL = scorecard_sql(("company", "week_start"), source="""(
    SELECT *, CAST(date_trunc('week', CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d')
                                           AS DATE)) AS DATE) AS week_start
    FROM check_lines WHERE year BETWEEN 1 AND 9999)""")

PARTNER_SHARE_SQL = f"SELECT partner, share_pct FROM ({PARTNER_SCORECARD_SQL})"
AVG_TICKET_SQL = f"SELECT partner, avg_ticket FROM ({PARTNER_SCORECARD_SQL})"
AVG_PRICE_SQL = f"SELECT partner, avg_price FROM ({PARTNER_SCORECARD_SQL})"
OWN_SHARE_SQL = f"SELECT partner, own_pct FROM ({PARTNER_SCORECARD_SQL})"
SERVICE_RATE_SQL = f"SELECT partner, service_pct FROM ({PARTNER_SCORECARD_SQL})"
PARTNER_CHECK_TOTALS_SQL = (
    f"SELECT partner, check_net, check_service, check_gross FROM ({PARTNER_SCORECARD_SQL})")
PARTNER_OWN_TOTALS_SQL = f"SELECT partner, own_net, own_qty FROM ({PARTNER_SCORECARD_SQL})"

# Headline total of the partner page and its Brazilian integer label.
GROSS_TOTAL_SQL = """
WITH g AS (
    SELECT coalesce(sum(CAST(net AS DECIMAL(18,4))), 0)
         + coalesce(sum(CAST(service AS DECIMAL(18,4))), 0) AS gross
    FROM check_lines
    WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime',
                       'Bebidas', 'Souvenir', 'Cozinha', 'Extras'))
SELECT CAST(gross AS DOUBLE) AS gross,
       replace(format('{:,}', CAST(round_even(CAST(gross AS DOUBLE), 0) AS BIGINT)), ',', '.') AS label
FROM g
"""

# Add-on net on each partner's checks and its share of the partner's check gross.
ADDON_MIX_SQL = """
WITH lines AS (
    SELECT check_id, category,
           CAST(net AS DECIMAL(18,4)) AS net,
           CAST(service AS DECIMAL(18,4)) AS service
    FROM check_lines),
credited_checks AS (
    SELECT DISTINCT check_id, category AS partner FROM lines
    WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')),
credited AS (
    SELECT c.partner, l.category, l.net, l.service
    FROM credited_checks c JOIN lines l ON l.check_id IS NOT DISTINCT FROM c.check_id),
gross AS (
    SELECT partner, coalesce(sum(net), 0) + coalesce(sum(service), 0) AS check_gross
    FROM credited GROUP BY partner),
mix AS (
    SELECT partner, category, coalesce(sum(net), 0) AS net
    FROM credited WHERE category IN ('Bebidas', 'Souvenir', 'Cozinha', 'Extras')
    GROUP BY partner, category)
SELECT m.partner, m.category, CAST(m.net AS DOUBLE) AS net,
       CASE WHEN g.check_gross > 0
            THEN CAST(m.net AS DOUBLE) / CAST(g.check_gross AS DOUBLE) * 100 ELSE 0 END AS mix_pct
FROM mix m JOIN gross g ON g.partner = m.partner
"""

# The partner credit as lines: every line of each partner's checks, once per partner.
PARTNER_CHECK_LINES_SQL = """
WITH credited_checks AS (
    SELECT DISTINCT check_id, category AS partner FROM check_lines
    WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime'))
SELECT c.partner, l.check_id, l.company, l.year, l.month, l.day, l.date_text,
       l.category, l.qty, l.net, l.service
FROM credited_checks c JOIN check_lines l ON l.check_id IS NOT DISTINCT FROM c.check_id
"""

def _brl_sql(x: str) -> str:
    d = f"round_even(CAST({x} AS DECIMAL(38,10)), 2)"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {d} < 0 THEN '-' ELSE '' END) || 'R$' || chr(160) "
            f"|| translate(format('{{:,.2f}}', abs(CAST({d} AS DOUBLE))), ',.', '.,') END")


# The scorecard printed as the partner page shows it.
PARTNER_SCORECARD_FORMATTED_SQL = f"""
SELECT partner,
       replace(format('{{:,}}', CAST(round_even(check_gross, 0) AS BIGINT)), ',', '.') AS check_gross_text,
       {_brl_sql('avg_ticket')} AS avg_ticket_text,
       {_brl_sql('avg_price')} AS avg_price_text,
       {_brl_sql('own_net')} AS own_net_text,
       {_brl_sql('check_service')} AS check_service_text,
       format('{{:.2f}}', share_pct) || '%' AS share_text,
       format('{{:.2f}}', own_pct) || '%' AS own_text,
       format('{{:.2f}}', service_pct) || '%' AS service_text
FROM ({PARTNER_SCORECARD_SQL})
"""

# Every visit's other lines divided among its partners.
PARTNER_REVENUE_SPLIT_SQL = """
WITH l AS (
    SELECT company, year, month, day, coalesce(CAST(net AS DECIMAL(18,4)), 0) + coalesce(CAST(service AS DECIMAL(18,4)), 0) AS amount, qty,
           CASE WHEN category IN ('Venda própria', 'Laçador', 'Tche', 'Prime') THEN category END AS partner,
           CASE WHEN check_id IS NULL OR check_id = '0' THEN 'line ' || row_number() OVER () ELSE '=' || check_id END AS visit
    FROM check_lines),
p AS (SELECT company, year, month, day, visit, partner, sum(amount) AS own,
             CASE WHEN partner IS NULL THEN 0 ELSE greatest(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0), 0) END AS guests
      FROM l GROUP BY company, year, month, day, visit, partner),
v AS (SELECT *, sum(guests) OVER w AS all_guests, count(partner) OVER w AS n, coalesce(sum(own) FILTER (partner IS NULL) OVER w, 0) AS other
      FROM p WINDOW w AS (PARTITION BY company, year, month, day, visit)),
s AS (SELECT company, year, month, partner, CASE WHEN partner IS NULL THEN 0 ELSE CAST(own AS DOUBLE) END AS own,
             CAST(other AS DOUBLE) * CASE WHEN n = 0 THEN 1 WHEN all_guests > 0 THEN CAST(guests AS DOUBLE) / CAST(all_guests AS DOUBLE) ELSE 1.0 / n END AS shared
      FROM v WHERE partner IS NOT NULL OR n = 0),
t AS (SELECT company, year, month, partner, sum(own) AS own, sum(shared) AS shared FROM s GROUP BY ALL)
SELECT *, own + shared AS gross, CASE WHEN sum(own + shared) OVER w > 0 THEN (own + shared) / sum(own + shared) OVER w * 100 ELSE 0 END AS share_pct
FROM t WINDOW w AS (PARTITION BY company, year, month)
"""

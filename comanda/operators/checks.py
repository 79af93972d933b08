"""Check-level work: one row per check, and lines credited to partners.

A check is every line sharing ``check_id`` (null ids form one check).  The
only shuffle that grows with the data is the grouping by check, so every
partner measure is computed from one per-check profile: the grouping runs a
map-side partial aggregate first, which also collapses hot ids such as the
counter check that every company uses every day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.numeric import from_units, sum0, units
from comanda.model import DEFAULT_TAXONOMY, Taxonomy


def _is(category: str) -> Column:
    return F.col("category") == F.lit(category)


def _flag(cond: Column) -> Column:
    """True when any line of the group satisfies ``cond``."""
    return F.coalesce(F.max(cond), F.lit(False))


def check_profile(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                  keys: Sequence[str] = (), with_addons: bool = False) -> DataFrame:
    """One row per check (``keys`` + ``check_id``) with its sums and partner flags.

    Amounts are exact sums in units of 1/10000 (see ``functions.numeric``).
    Columns: ``n`` lines, ``net`` and ``service`` (null-skipping sums),
    ``listed_net``/``listed_service`` over partner and add-on lines, and per
    partner ``p{i}_has``, ``p{i}_own_net``, ``p{i}_own_qty``.  With
    ``with_addons``, per add-on ``a{j}_has`` and ``a{j}_net``.
    """
    listed = F.col("category").isin(list(tax.listed))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(units("net")).alias("net"),
        F.sum(units("service")).alias("service"),
        F.sum(F.when(listed, units("net"))).alias("listed_net"),
        F.sum(F.when(listed, units("service"))).alias("listed_service"),
    ]
    for i, p in enumerate(tax.partners):
        aggs += [
            _flag(_is(p)).alias(f"p{i}_has"),
            F.sum(F.when(_is(p), units("net"))).alias(f"p{i}_own_net"),
            F.sum(F.when(_is(p), units("qty"))).alias(f"p{i}_own_qty"),
        ]
    if with_addons:
        for j, a in enumerate(tax.addons):
            aggs += [
                _flag(_is(a)).alias(f"a{j}_has"),
                F.sum(F.when(_is(a), units("net"))).alias(f"a{j}_net"),
            ]
    return lines.groupBy(*keys, "check_id").agg(*aggs)


def partner_sets(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per check: ``check_id``, line count ``n`` and its partners in declared order."""
    flags = [_flag(_is(p)).alias(f"p{i}_has") for i, p in enumerate(tax.partners)]
    prof = lines.groupBy("check_id").agg(F.count(F.lit(1)).alias("n"), *flags)
    present = F.array(*[F.when(F.col(f"p{i}_has"), F.lit(p)) for i, p in enumerate(tax.partners)])
    return prof.select("check_id", "n", F.filter(present, lambda x: x.isNotNull()).alias("partners"))


def partner_check_lines(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                        max_hot_checks: int = 4096, salts: int = 64) -> DataFrame:
    """Every line of every check that has a line of the partner, once per partner.

    The lines are joined back to their per-check partner sets in a single
    pass.  Checks holding more than ``1 / max_hot_checks`` of all lines are
    hot; there can be at most ``max_hot_checks`` of them, so their sets are
    broadcast and their lines are matched in place.  All other lines are
    matched in a shuffled join on ``check_id``; hot lines travel through that
    shuffle under a salted key that matches nothing, so they spread over
    ``salts`` partitions instead of piling onto one.  Lines of hot checks
    without a partner are dropped before it.
    """
    sets = partner_sets(lines, tax)
    # A bare row count: Parquet answers it without decoding any column.
    total = lines.agg(F.count(F.lit(1)).alias("total_lines"))
    sized = sets.crossJoin(F.broadcast(total))
    limit = F.col("total_lines") / F.lit(float(max_hot_checks))
    with_partners = F.size("partners") > 0
    hot = sized.filter(F.col("n") > limit).select(
        F.col("check_id").alias("hot_id"), F.col("partners").alias("hot_partners"))
    cold = sized.filter((F.col("n") <= limit) & with_partners).select(
        F.struct(F.lit(0).cast("long").alias("salt"), "check_id").alias("cold_key"), F.col("partners").alias("cold_partners"))

    tagged = lines.join(F.broadcast(hot), lines["check_id"].eqNullSafe(hot["hot_id"]), "left").filter(
        F.col("hot_partners").isNull() | (F.size("hot_partners") > 0))
    # Neighbours travel together, since similar rows compress better: a salt holds for a run of lines.
    run = F.shiftright(F.monotonically_increasing_id(), 10)
    salt = F.when(F.col("hot_partners").isNull(), F.lit(0)).otherwise(F.lit(1) + F.pmod(F.xxhash64(run), F.lit(salts)))
    # One struct as the key: a salt of its own would be a constant on one side, which
    # the optimizer takes out of the shuffle.  The id travels in the key only.
    others = [c for c in lines.columns if c != "check_id"]
    keyed = tagged.select(F.struct(salt.alias("salt"), "check_id").alias("_key"), *others, "hot_partners")
    matched = keyed.join(cold, F.col("_key") == F.col("cold_key"), "left")
    partners = F.coalesce(F.col("hot_partners"), F.col("cold_partners"))
    return matched.filter(partners.isNotNull()).select(F.explode(partners).alias("partner"), "_key.check_id", *others).select("partner", *lines.columns)


def check_summary(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per check: lines, distinct companies, partners, guests and amounts.

    Distinct companies are counted by grouping on (check, company) first, so
    no group ever holds more than one row per company.
    """
    is_partner = F.col("category").isin(list(tax.partners))
    per_company = lines.groupBy("check_id", "company").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_partner, units("qty"))).alias("pax"),
        F.sum(units("net")).alias("net"),
        F.sum(units("service")).alias("service"),
        *[_flag(_is(p)).alias(f"p{i}_has") for i, p in enumerate(tax.partners)],
    )
    per_check = per_company.groupBy("check_id").agg(
        F.sum("n").alias("lines"),
        F.count("company").alias("companies"),
        sum0("pax").alias("pax"),
        sum0("net").alias("net"),
        sum0("service").alias("service"),
        *[_flag(F.col(f"p{i}_has")).alias(f"p{i}_has") for i in range(len(tax.partners))],
    )
    present = F.array(*[F.when(F.col(f"p{i}_has"), F.lit(p)) for i, p in enumerate(tax.partners)])
    return per_check.select(
        "check_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("companies").cast("bigint").alias("companies"),
        F.filter(present, lambda x: x.isNotNull()).alias("partners"),
        from_units("pax").alias("pax"),
        from_units("net").alias("net"),
        from_units("service").alias("service"),
        from_units(F.col("net") + F.col("service")).alias("gross"),
    )


def partner_overlap(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Checks shared by each unordered pair of partners, and their gross."""
    prof = check_profile(lines, tax)
    n = len(tax.partners)
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    aggs = []
    for i, j in pairs:
        both = F.col(f"p{i}_has") & F.col(f"p{j}_has")
        aggs += [
            F.count_if(both).alias(f"c{i}_{j}"),
            sum0(F.when(both, F.col("net"))).alias(f"n{i}_{j}"),
            sum0(F.when(both, F.col("service"))).alias(f"s{i}_{j}"),
        ]
    totals = prof.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(tax.partners[i]).alias("partner_a"),
            F.lit(tax.partners[j]).alias("partner_b"),
            F.col(f"c{i}_{j}").cast("bigint").alias("checks"),
            from_units(F.col(f"n{i}_{j}") + F.col(f"s{i}_{j}")).alias("gross"),
        )
        for i, j in pairs
    ])
    return totals.select(F.inline(rows))


# Reference SQL (DuckDB dialect) over the view ``check_lines``.
CHECK_SUMMARY_SQL = """
WITH c AS (
    SELECT check_id, count(*) AS lines, count(DISTINCT company) AS companies,
           bool_or(category = 'Venda própria') AS p1, bool_or(category = 'Laçador') AS p2,
           bool_or(category = 'Tche') AS p3, bool_or(category = 'Prime') AS p4,
           coalesce(sum(CASE WHEN category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')
                             THEN CAST(qty AS DECIMAL(18,4)) END), 0) AS pax,
           coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS net,
           coalesce(sum(CAST(service AS DECIMAL(18,4))), 0) AS service
    FROM check_lines GROUP BY check_id)
SELECT check_id, CAST(lines AS BIGINT) AS lines, CAST(companies AS BIGINT) AS companies,
       list_filter([CASE WHEN p1 THEN 'Venda própria' END, CASE WHEN p2 THEN 'Laçador' END,
                    CASE WHEN p3 THEN 'Tche' END, CASE WHEN p4 THEN 'Prime' END],
                   lambda x: x IS NOT NULL) AS partners,
       CAST(pax AS DOUBLE) AS pax, CAST(net AS DOUBLE) AS net, CAST(service AS DOUBLE) AS service,
       CAST(net + service AS DOUBLE) AS gross
FROM c
"""

PARTNER_OVERLAP_SQL = """
WITH partners(partner, position) AS (
    VALUES ('Venda própria', 1), ('Laçador', 2), ('Tche', 3), ('Prime', 4)),
pairs AS (
    SELECT a.partner AS partner_a, b.partner AS partner_b
    FROM partners a JOIN partners b ON a.position < b.position),
c AS (
    SELECT check_id,
           coalesce(sum(CAST(net AS DECIMAL(18,4))), 0)
           + coalesce(sum(CAST(service AS DECIMAL(18,4))), 0) AS gross,
           list(DISTINCT category) AS cats
    FROM check_lines GROUP BY check_id)
SELECT p.partner_a, p.partner_b,
       CAST(count(c.cats) AS BIGINT) AS checks,
       CAST(coalesce(sum(c.gross), 0) AS DOUBLE) AS gross
FROM pairs p LEFT JOIN c
  ON list_contains(c.cats, p.partner_a) AND list_contains(c.cats, p.partner_b)
GROUP BY p.partner_a, p.partner_b
"""

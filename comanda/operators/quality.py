"""Data-quality counts for the check lines and the target sheet.

Each report makes one pass: the table is grouped by the whole row, and every
rule is then a count weighted by the copies, over that grouped table.  Check
lines are shuffled before they are grouped: few of them are copies, so grouping
each input split first would only hold the whole split in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.calendar import parse_date
from comanda.model import DEFAULT_TAXONOMY, MONTHS, Taxonomy
from comanda.sources.tables import tasks_for

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _weighted(cond: Column) -> Column:
    """Lines of the grouped rows meeting ``cond``, each row counted with its copies."""
    return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_n"))), F.lit(0))


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in rules])
    return counts.select(F.inline(rows))


def sales_quality_report(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per rule with the number of check lines breaking it."""
    d = parse_date("date_text")
    rules: dict[str, Column] = {
        "null_check_id": F.col("check_id").isNull(),
        "null_company": F.col("company").isNull(),
        "null_calendar": F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull(),
        "month_out_of_range": ~F.col("month").between(1, 12),
        "unparsed_date": d.isNull(),
        "date_mismatch": F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
        & ((F.year(d) != F.col("year")) | (F.month(d) != F.col("month")) | (F.dayofmonth(d) != F.col("day"))),
        "null_category": F.col("category").isNull(),
        "unlisted_category": F.col("category").isNotNull() & ~F.col("category").isin(list(tax.listed)),
        "null_service": F.col("service").isNull(),
        "negative_qty": F.col("qty") < 0,
    }
    distinct_rows = lines.repartition(tasks_for(lines), *lines.columns).groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct_rows.agg(
        *[_weighted(c).alias(r) for r, c in rules.items()],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    return _rule_rows(counts, list(rules) + ["repeated_row"])


def targets_quality_report(targets: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per rule with the number of target sheet rows breaking it."""
    t = F.col("target")
    rules: dict[str, Column] = {
        "blank_target": t.isNull() | (t == ""),
        "unreadable_target": t.isNotNull() & (t != "") & ~t.rlike(_PLAIN_NUMBER),
        "unknown_month_name": ~F.coalesce(F.col("month_name").isin(list(MONTHS)), F.lit(False)),
        "day_out_of_range": ~F.coalesce(F.col("day").between(1, 31), F.lit(False)),
        "null_year": F.col("year").isNull(),
        "non_partner_category": ~F.coalesce(F.col("category").isin(list(tax.partners)), F.lit(False)),
    }
    key = ["company", "year", "month_name", "day", "category"]
    distinct_rows = targets.groupBy(*targets.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(
        *[F.sum(F.when(F.coalesce(c, F.lit(False)), F.col("_n"))).alias(r) for r, c in rules.items()],
        F.sum("_n").alias("_key_n"), F.sum(F.col("_n") - 1).alias("_copies"))
    counts = per_key.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules],
        F.coalesce(F.sum(F.col("_key_n") - 1), F.lit(0)).alias("repeated_key"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("repeated_row"))
    return _rule_rows(counts, list(rules) + ["repeated_key", "repeated_row"])


# Reference SQL (DuckDB dialect) over the views ``check_lines`` and ``daily_targets``.
SALES_QUALITY_REPORT_SQL = """
WITH d AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS DATE)
        END AS sale_date
    FROM check_lines),
c AS (
    SELECT count(*) FILTER (WHERE check_id IS NULL) AS null_check_id,
           count(*) FILTER (WHERE company IS NULL) AS null_company,
           count(*) FILTER (WHERE year IS NULL OR month IS NULL OR day IS NULL) AS null_calendar,
           count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) AS month_out_of_range,
           count(*) FILTER (WHERE sale_date IS NULL) AS unparsed_date,
           count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                                  AND (year(sale_date) <> year OR month(sale_date) <> month
                                       OR day(sale_date) <> day)) AS date_mismatch,
           count(*) FILTER (WHERE category IS NULL) AS null_category,
           count(*) FILTER (WHERE category NOT IN ('Venda própria', 'Laçador', 'Tche', 'Prime',
                                                   'Bebidas', 'Souvenir', 'Cozinha', 'Extras'))
               AS unlisted_category,
           count(*) FILTER (WHERE service IS NULL) AS null_service,
           count(*) FILTER (WHERE qty < 0) AS negative_qty
    FROM d),
r AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row
      FROM (SELECT count(*) AS n FROM check_lines
            GROUP BY check_id, company, year, month, day, date_text, category, qty, net, service))
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
    SELECT * FROM c, r) UNPIVOT (rows FOR rule IN (
        null_check_id, null_company, null_calendar, month_out_of_range, unparsed_date,
        date_mismatch, null_category, unlisted_category, null_service, negative_qty, repeated_row))
"""

TARGETS_QUALITY_REPORT_SQL = """
WITH c AS (
    SELECT count(*) FILTER (WHERE target IS NULL OR target = '') AS blank_target,
           count(*) FILTER (WHERE target IS NOT NULL AND target <> ''
                                  AND NOT regexp_full_match(target, '-?[0-9]+(\\.[0-9]+)?'))
               AS unreadable_target,
           count(*) FILTER (WHERE month_name IS NULL OR month_name NOT IN (
               'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
               'Setembro', 'Outubro', 'Novembro', 'Dezembro')) AS unknown_month_name,
           count(*) FILTER (WHERE day IS NULL OR day NOT BETWEEN 1 AND 31) AS day_out_of_range,
           count(*) FILTER (WHERE year IS NULL) AS null_year,
           count(*) FILTER (WHERE category IS NULL OR category NOT IN
               ('Venda própria', 'Laçador', 'Tche', 'Prime')) AS non_partner_category
    FROM daily_targets),
k AS (SELECT coalesce(sum(n - 1), 0) AS repeated_key FROM (
    SELECT count(*) AS n FROM daily_targets GROUP BY company, year, month_name, day, category)),
r AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
    SELECT count(*) AS n FROM daily_targets GROUP BY company, year, month_name, day, category, target))
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (SELECT * FROM c, k, r)
UNPIVOT (rows FOR rule IN (blank_target, unreadable_target, unknown_month_name, day_out_of_range,
                           null_year, non_partner_category, repeated_key, repeated_row))
"""

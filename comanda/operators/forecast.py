"""Daily guest forecast per company and partner, to propose next month's targets.

For each company the forecast month is the month after its last sale day.
Each day of that month gets, per partner, the mean guests of the same
weekday over the trailing ``weeks`` weeks before the month (days without
sales count as zero), next to the target the sheet already holds for that
day, if any.  Work is two small aggregates (per company, partner and day,
then per weekday) and a join; no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import month_number
from comanda.functions.numeric import from_units, parse_plain_number, sum_units
from comanda.model import DEFAULT_TAXONOMY, Taxonomy


def _sale_day(y, m, d):
    ymd = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(F.col("year").between(1, 9999), F.try_to_date(ymd, "yyyy-MM-dd"))


def daily_pax(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Guests per company, partner and calendar day (year, month and day must form a date)."""
    own = lines.filter(F.col("category").isin(list(tax.partners)) & F.col("company").isNotNull())
    dated = own.withColumn("sale_day", _sale_day("year", "month", "day")).filter(F.col("sale_day").isNotNull())
    return dated.groupBy("company", F.col("category").alias("partner"), "sale_day").agg(
        sum_units("qty").alias("pax"))


def daily_pax_forecast(lines: DataFrame, target_rows: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                       weeks: int = 8) -> DataFrame:
    """One row per company, partner and day of the company's next month."""
    daily = daily_pax(lines, tax)
    by_company = Window.partitionBy("company")
    last_day = F.max("sale_day").over(by_company)
    framed = (daily.withColumn("opened", F.min("sale_day").over(by_company)).withColumn("month_start", F.add_months(F.trunc(last_day, "month"), 1))
              .withColumn("window_start", F.greatest("opened", F.date_sub("month_start", 7 * weeks))))
    in_window = framed.filter(
        (F.col("sale_day") >= F.col("window_start")) & (F.col("sale_day") < F.col("month_start")))
    by_weekday = in_window.groupBy("company", "month_start", "window_start", "partner",
                                   F.weekday("sale_day").alias("weekday_no")).agg(
        F.sum("pax").alias("window_pax"))
    # At most partners x 7 entries per company.
    per_company = by_weekday.groupBy("company", "month_start", "window_start").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws("|", "partner", F.col("weekday_no").cast("string")), "window_pax"))).alias("history"))
    partners = F.array(*[F.lit(p) for p in tax.partners])
    grid = per_company.select(
        "company", "history", "month_start", "window_start",
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("sale_day"),
    ).select("company", "history", "month_start", "window_start", "sale_day", F.explode(partners).alias("partner"),
             F.weekday("sale_day").alias("weekday_no"))
    seen = F.try_element_at("history", F.concat_ws("|", "partner", F.col("weekday_no").cast("string")))
    typed = target_rows.select(
        "company", F.col("category").alias("partner"),
        _sale_day("year", month_number("month_name"), "day").alias("sale_day"),
        parse_plain_number("target", default=0).alias("target"))
    goals = typed.filter(F.col("sale_day").isNotNull()).groupBy("company", "partner", "sale_day").agg(
        F.sum("target").alias("target"))
    out = grid.withColumn("window_pax", seen).join(goals, ["company", "partner", "sale_day"], "left")
    # How often the weekday came round in the window, which starts no earlier than the company.
    wait = F.pmod(F.col("weekday_no") - F.weekday("window_start"), F.lit(7))
    times = F.ceil((F.datediff("month_start", "window_start") - wait) / 7)
    forecast = from_units(F.coalesce(F.col("window_pax"), F.lit(0))) / F.greatest(times, F.lit(1)).cast("double")
    return out.select(
        "company", "partner", "sale_day", F.col("weekday_no").cast("int").alias("weekday_no"),
        F.round(forecast, 2).alias("forecast_pax"),
        F.col("target").cast("double").alias("current_target"))

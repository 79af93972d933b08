"""Ready-made jobs: each takes a Spark session and a data folder holding the
landed tables (``check_lines``, ``daily_targets``, ``sales_feed`` as Parquet)
and returns the report as a DataFrame, over the whole tables.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``comanda.operators`` and take DataFrames.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from comanda.functions.numeric import from_units
from comanda.model import CHECK_LINES_SCHEMA, Selection
from comanda.operators import audits, categories, checks, crosstab, filters, forecast, history, linewise, partners, printed, quality, targets, trends
from comanda.model import PARTNERS
from comanda.operators import versions
from comanda.plans import conform, feed_ingest, pages
from comanda.plans.targets_load import load_targets
from comanda.session import scratch_dir
from comanda.streaming import feed as feed_streams
from comanda.sources.editions import Editions
from comanda.sources.feed import parse_feed, tagged_feed
from comanda.sources.tables import read_check_lines, read_daily_targets, read_sales_feed, scan_or_empty as _scan_or_empty, table_path


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_check_lines(spark, table_path(data_dir, "check_lines"))


def targets_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_targets(spark, table_path(data_dir, "daily_targets"))


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales_feed(spark, table_path(data_dir, "sales_feed"))


# Partner page ---------------------------------------------------------------

def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner: whole-check revenue, own guests and net, ticket, price and shares."""
    return partners.partner_scorecard(lines_of(spark, data_dir))


def partner_scorecard_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner scorecard as printed: Brazilian integer, currency and percentage texts."""
    return partners.scorecard_formatted(partners.partner_scorecard(lines_of(spark, data_dir)))


def partner_scorecard_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner scorecard per company and week, checks formed inside each week."""
    return partners.partner_scorecard_by_week(lines_of(spark, data_dir))


def partner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's check gross as a percentage of the partner-page gross total."""
    return partners.partner_scorecard(lines_of(spark, data_dir)).select("partner", "share_pct")


def avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ticket per partner: whole-check gross per guest of the partner."""
    return partners.partner_scorecard(lines_of(spark, data_dir)).select("partner", "avg_ticket")


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per guest of each partner's own lines."""
    return partners.partner_scorecard(lines_of(spark, data_dir)).select("partner", "avg_price")


def own_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each partner's check gross that comes from its own lines."""
    return partners.partner_scorecard(lines_of(spark, data_dir)).select("partner", "own_pct")


def service_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service charge as a percentage of net on each partner's checks."""
    return partners.partner_scorecard(lines_of(spark, data_dir)).select("partner", "service_pct")


def partner_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, service and gross of the whole checks credited to each partner."""
    return partners.partner_check_totals(lines_of(spark, data_dir))


def partner_own_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and guests of each partner's own lines."""
    return partners.partner_own_totals(lines_of(spark, data_dir))


def gross_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline total of the partner page, net plus service of partner and add-on lines, with its label."""
    return partners.gross_total(lines_of(spark, data_dir))


def addon_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net of each add-on sold on a partner's checks and its share of that partner's check gross."""
    return partners.addon_mix(lines_of(spark, data_dir))


def partner_check_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every check holding a partner's line, once per partner."""
    return checks.partner_check_lines(lines_of(spark, data_dir))


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check: lines, companies, partners, guests and amounts."""
    return checks.check_summary(lines_of(spark, data_dir))


def partner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks shared by each pair of partners, and their gross."""
    return checks.partner_overlap(lines_of(spark, data_dir))


def approx_distinct_checks_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct checks per partner and year (HyperLogLog++)."""
    return partners.approx_distinct_checks_by_partner(lines_of(spark, data_dir))


def partner_scorecard_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of every (company, year, month), checks formed inside each period."""
    lines = lines_of(spark, data_dir)
    keys = ("company", "year", "month")
    periods = lines.dropna(subset=list(keys))
    return partners.partner_scorecard(periods, keys=keys)


# Category page --------------------------------------------------------------

def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and net per category."""
    return categories.category_totals(lines_of(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percentage of total net."""
    return categories.category_share(lines_of(spark, data_dir))


def append_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals with a total row of quantities and cent-rounded nets."""
    out = categories.append_total_row(lines_of(spark, data_dir))
    return out.select("category", "is_total", from_units("qty").alias("qty"), from_units("net").alias("net"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, net and share per category, with a total row."""
    return categories.category_summary(lines_of(spark, data_dir))


def category_summary_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category summary as printed: money and percentage texts."""
    return categories.summary_formatted(categories.category_summary(lines_of(spark, data_dir)))


def category_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category summary of every (company, year, month)."""
    keys = ("company", "year", "month")
    return categories.category_summary(lines_of(spark, data_dir).dropna(subset=list(keys)), keys)


def category_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar series of net per category, total bar included, with US-style money labels."""
    return categories.category_revenue_series(categories.category_summary(lines_of(spark, data_dir)))


def order_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals ordered by the declared partner and add-on list."""
    return categories.order_by_domain(categories.category_totals(lines_of(spark, data_dir)))


def net_service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the category page: net and service of all lines."""
    return categories.net_service_totals(lines_of(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option lists of the selection widgets from the unfiltered lines."""
    return categories.filter_options(lines_of(spark, data_dir))


# Cross-tabs and series ------------------------------------------------------

def pivot_partner_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests by partner and day of month, with margins (long form)."""
    return crosstab.pivot_partner_qty(lines_of(spark, data_dir))


def pivot_partner_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net of partners' own lines by partner and day of month, with margins (long form)."""
    return crosstab.pivot_partner_net(lines_of(spark, data_dir))


def pivot_category_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity by category and day of month, with margins (long form)."""
    return crosstab.pivot_category_qty(lines_of(spark, data_dir))


def pivot_category_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net by category and day of month, with margins (long form)."""
    return crosstab.pivot_category_net(lines_of(spark, data_dir))


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner guest cross-tab with its non-zero margin cells flagged."""
    return crosstab.flag_totals(crosstab.pivot_partner_qty(lines_of(spark, data_dir)))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily revenue series per category."""
    return crosstab.daily_trend(lines_of(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue series by weekday and category, from the sale date text."""
    return crosstab.weekday_sales(lines_of(spark, data_dir))


def weekday_sales_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per company, weekday and category."""
    return crosstab.weekday_sales_by_company(lines_of(spark, data_dir))


def daily_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, net, service and guests per company and day."""
    return crosstab.daily_company_revenue(lines_of(spark, data_dir))


# Targets --------------------------------------------------------------------

def targets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target sheet typed and written as a table: month number from the name, unreadable targets as 0."""
    return load_targets(spark, table_path(data_dir, "daily_targets"), scratch_dir(spark, "targets"))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and partners of each sheet month without any target row."""
    return targets.target_coverage(targets_of(spark, data_dir))


def block_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner guest targets per block of days."""
    bt = targets.block_targets(targets_of(spark, data_dir))
    return bt.select("category", "block", from_units("target").alias("target"))


def block_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner guests per block of days."""
    ba = targets.block_actuals(lines_of(spark, data_dir))
    return ba.select("category", "block", from_units("actual").alias("actual"))


def complete_day_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner guests on all four day blocks, zero-filled."""
    return targets.complete_day_blocks(targets.block_actuals(lines_of(spark, data_dir)))


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.align_target_actual(targets.block_targets(targets_of(spark, data_dir)),
                                       targets.block_actuals(lines_of(spark, data_dir)))


def align_target_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block targets and actuals side by side; targets decide the partners."""
    a = _aligned(spark, data_dir)
    return a.select("category", "block", from_units("target").alias("target"),
                    from_units("actual").alias("actual"), "no_targets")


def attainment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total attainment per partner over its four day blocks."""
    return targets.attainment_total(lines_of(spark, data_dir), targets_of(spark, data_dir))


def block_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attainment per partner and day block."""
    return targets.block_attainment(_aligned(spark, data_dir))


def target_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest targets against actual guests per partner and day block, with a colour band."""
    return targets.target_vs_actual(lines_of(spark, data_dir), targets_of(spark, data_dir))


def target_vs_actual_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attainment table as printed: truncated counts and whole percentages."""
    return targets.target_vs_actual_formatted(target_vs_actual(spark, data_dir))


def target_attainment_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attainment table for every company and month at once."""
    return targets.target_attainment_by_period(lines_of(spark, data_dir), targets_of(spark, data_dir))


def conformed_names_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct misspelt category, month and company names, and show how monthly target attainment changes.

    The corrected tables are written under ``out_dir``, laid out like a data folder.
    """
    return conform.conform_names(lines_of(spark, data_dir), targets_of(spark, data_dir), out_dir or scratch_dir(spark, "conformed_names"))


# Filters --------------------------------------------------------------------

def filter_partner_sales(spark: SparkSession, data_dir: str,
                         sel: Selection = Selection(years=(2024, 2025), months=("Março",))) -> DataFrame:
    """Lines of a partner-page selection (default: March of 2024 and 2025)."""
    return filters.filter_partner_sales(lines_of(spark, data_dir), sel)


def filter_category_sales(spark: SparkSession, data_dir: str,
                          sel: Selection = Selection(years=(2025,), categories=("Bebidas", "Laçador"))
                          ) -> DataFrame:
    """Lines of a category-page selection (default: 2025, Bebidas and Laçador)."""
    return filters.filter_category_sales(lines_of(spark, data_dir), sel)


def filter_targets(spark: SparkSession, data_dir: str,
                   sel: Selection = Selection(years=(2026,), months=("Janeiro",))) -> DataFrame:
    """Target rows of a partner-page selection (default: January 2026)."""
    return filters.filter_targets(targets_of(spark, data_dir), sel)


def filter_current_period(spark: SparkSession, data_dir: str,
                          as_of: _dt.date | None = _dt.date(2025, 3, 15)) -> DataFrame:
    """Lines of the year and month of a reference date (default 2025-03-15)."""
    return filters.filter_current_period(lines_of(spark, data_dir), as_of)


def filter_category_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of partner and add-on categories."""
    return filters.filter_category_group(lines_of(spark, data_dir))


# Per-line functions ---------------------------------------------------------

def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese month name of each line's month."""
    return linewise.month_labels(lines_of(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale date of each line, read from its date text."""
    return linewise.sale_dates(lines_of(spark, data_dir))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese weekday name of each line's sale date."""
    return linewise.weekday_names(lines_of(spark, data_dir))


def day_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target day block of each line's day of month."""
    return linewise.day_blocks(lines_of(spark, data_dir))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service over net in percent per line, guarded on a positive net."""
    return linewise.service_ratios(lines_of(spark, data_dir))


def attainment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour band of each line's net read as a percentage."""
    return linewise.net_bands(lines_of(spark, data_dir))


def fmt_int_br(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazilian integer text of each line's net."""
    return linewise.fmt_int_br(lines_of(spark, data_dir))


def fmt_count_dash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated Brazilian count text of each line's quantity."""
    return linewise.fmt_count_dash(lines_of(spark, data_dir))


def fmt_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazilian currency text of each line's net."""
    return linewise.fmt_brl(lines_of(spark, data_dir))


def fmt_money_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-style money text of each line's net."""
    return linewise.fmt_money_us(lines_of(spark, data_dir))


def fmt_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-decimal percentage text of each line's net."""
    return linewise.fmt_pct(lines_of(spark, data_dir))


def fmt_pct_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number percentage text of each line's net."""
    return linewise.fmt_pct_whole(lines_of(spark, data_dir))


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check lines cast to the typed sales schema."""
    return linewise.normalize_sales(lines_of(spark, data_dir))


# Data quality ---------------------------------------------------------------

def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lines breaking each data-quality rule."""
    return quality.sales_quality_report(lines_of(spark, data_dir))


def targets_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sheet rows breaking each data-quality rule."""
    return quality.targets_quality_report(targets_of(spark, data_dir))


def sale_date_reconciliation(spark: SparkSession, data_dir: str, formats: Sequence[str] = audits.DATE_FORMATS) -> DataFrame:
    """How far the terminals' date texts depart from the sales calendar, per company and date format."""
    return audits.date_reconciliation(lines_of(spark, data_dir), formats)


def name_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, month and company texts that miss a valid name only by case, accents or spaces."""
    return audits.name_variants(lines_of(spark, data_dir), targets_of(spark, data_dir))


def partner_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner revenue that comes only from check ids shared by several companies and days."""
    return audits.attribution_audit(lines_of(spark, data_dir))


def check_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of lines, guests and gross per check, by partner."""
    return audits.size_profile(lines_of(spark, data_dir))


# Trends ---------------------------------------------------------------------

def daily_revenue_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's daily revenue beside its usual level for that weekday."""
    return trends.revenue_watch(lines_of(spark, data_dir))


def partner_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's monthly revenue and guests beside the month and the year before."""
    return trends.partner_growth(lines_of(spark, data_dir))


def partner_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's partner revenue moved since a year earlier: by guests, partner mix or price."""
    return trends.revenue_bridge(lines_of(spark, data_dir))


def partner_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's revenue divided among the partners that brought it, so that nothing counts twice."""
    return partners.revenue_split(lines_of(spark, data_dir))


def target_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's guests against target day by day, the feed's latest lines included."""
    return trends.target_pace(check_lines_upsert(spark, data_dir), targets_of(spark, data_dir))


# Sales feed -----------------------------------------------------------------

def sales_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed response, write lines and quarantine, return the lines table."""
    out = scratch_dir(spark, "sales_feed_ingest")
    feed_ingest.ingest_feed(feed_of(spark, data_dir), out)
    return feed_ingest.ingested_lines(spark, out)


def feed_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's current version of every check-day group."""
    return versions.current_versions(parse_feed(feed_of(spark, data_dir)).lines)


def _line_tables(spark: SparkSession, data_dir: str, root: str) -> Editions:
    return Editions(spark, root, {"check_lines": table_path(data_dir, "check_lines")})


def check_lines_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the feed into the check lines, rewriting only the months it changes, and return them."""
    return feed_ingest.upsert(_line_tables(spark, data_dir, state_dir or scratch_dir(spark, "check_lines")), feed_of(spark, data_dir))


def nightly_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the feed, refresh the monthly scorecards it touches, and report how they changed.

    With the ``state_dir`` of an earlier run, goes on from the lines and scorecards published there.
    """
    return feed_ingest.refresh(_line_tables(spark, data_dir, state_dir or scratch_dir(spark, "nightly_refresh")), feed_of(spark, data_dir))


def check_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every fetched version of each check-day group, with its time of validity and what it changed.

    The lines of each version are kept as table ``history`` under ``state_dir``; a later run with the same
    folder adds the versions of new fetches only.
    """
    tables = _line_tables(spark, data_dir, state_dir or scratch_dir(spark, "check_history"))
    return history.version_summary(feed_ingest.keep_history(tables, feed_of(spark, data_dir)))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed records by days between sale date and fetch."""
    return versions.lateness_profile(parse_feed(feed_of(spark, data_dir)).lines)


def feed_refetch_list(spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2026, 1, 1),
                      last: _dt.date = _dt.date(2026, 1, 31)) -> DataFrame:
    """Company days whose closing fetch never arrived, to be fetched again (default: January 2026)."""
    return versions.refetch_list(lines_of(spark, data_dir), parse_feed(feed_of(spark, data_dir)).lines, first, last)


def feed_partner_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests and net per company, day and partner over the feed's current versions."""
    current = versions.current_versions(parse_feed(feed_of(spark, data_dir)).lines)
    return versions.feed_partner_daily(current, PARTNERS)


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lines from the folder, or an empty table with a warning when they are missing."""
    return _scan_or_empty(spark, table_path(data_dir, "check_lines"))


# Whole pages -----------------------------------------------------------------

def partner_page_report(spark: SparkSession, data_dir: str, sel: Selection = Selection(),
                        out_dir: str | None = None) -> DataFrame:
    """The partner page for one selection: all its tables written, the scorecard returned."""
    out = out_dir or scratch_dir(spark, "partner_page")
    return pages.run_partner_page(spark, table_path(data_dir, "check_lines"),
                                  table_path(data_dir, "daily_targets"), out, sel)


def category_page_report(spark: SparkSession, data_dir: str, sel: Selection = Selection(),
                         out_dir: str | None = None) -> DataFrame:
    """The category page for one selection: all its tables written, the summary returned."""
    out = out_dir or scratch_dir(spark, "category_page")
    return pages.run_category_page(spark, table_path(data_dir, "check_lines"), out, sel)


def printed_pages(spark: SparkSession, data_dir: str, sel: Selection = Selection(years=(2025,), months=("Dezembro",)),
                  out_dir: str | None = None) -> DataFrame:
    """All tables of both pages as printed, for one selection (default: December 2025), in one table."""
    return pages.print_pages(spark, table_path(data_dir, "check_lines"), table_path(data_dir, "daily_targets"),
                             out_dir or scratch_dir(spark, "printed_pages"), sel)


def daily_crosstabs_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily cross-tabs as printed: one line of formatted cells per category."""
    sums = crosstab.condensed(lines_of(spark, data_dir))
    return printed.printed_crosstabs(sums, sums)


# Streams ---------------------------------------------------------------------
# Each job runs its stream over what has landed (an ``availableNow`` trigger)
# with a checkpoint under the session's checkpoint root, then returns the
# resulting table.  The feed's table is the landing zone, as one file or as a
# folder of part files.  Called again with the same ``state_dir``, a job reads
# only what has landed since; without one it starts afresh.

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream can't start from a single file, but from a pattern that matches it.
    return feed_streams.feed_stream(spark, table_path(data_dir, "sales_feed")[:-1] + "[t]")


def _land(spark: SparkSession, data_dir: str, name: str, state_dir: str | None) -> str:
    root = state_dir or scratch_dir(spark, name)
    q = feed_streams.start_feed_landing(_landing(spark, data_dir), f"{root}/landed", f"{root}/checkpoint")
    feed_streams.run_to_end(q)
    return f"{root}/landed"


def sales_feed_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into typed lines and quarantine; return the lines landed."""
    return feed_streams.landed_lines(spark, _land(spark, data_dir, "sales_feed_stream", state_dir))


def check_lines_upsert_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into the check lines, which are up to date after every trigger; return them."""
    root = state_dir or scratch_dir(spark, "check_lines_upsert_stream")
    tables = _line_tables(spark, data_dir, f"{root}/tables")
    feed_streams.run_to_end(feed_streams.start_line_updates(_landing(spark, data_dir), tables, f"{root}/checkpoint"))
    return tables.table("check_lines", CHECK_LINES_SCHEMA)


def feed_partner_daily_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream partner sums per check-day version; return the daily figures of the newest versions."""
    root = state_dir or scratch_dir(spark, "feed_partner_daily_stream")
    q = feed_streams.start_partner_daily(_landing(spark, data_dir), f"{root}/versions", f"{root}/checkpoint")
    feed_streams.run_to_end(q)
    return feed_streams.partner_daily_view(spark, f"{root}/versions")


def live_target_attainment_stream(spark: SparkSession, data_dir: str,
                                  year: int = 2026, month: int = 1, state_dir: str | None = None) -> DataFrame:
    """Stream the feed, then report the month's attainment over the current check lines."""
    landed = feed_streams.landed_lines(spark, _land(spark, data_dir, "live_target_attainment_stream", state_dir))
    return feed_streams.live_target_attainment(lines_of(spark, data_dir), landed,
                                               targets_of(spark, data_dir), year, month)


def daily_pax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's daily guests per company and partner, beside the current targets."""
    return forecast.daily_pax_forecast(lines_of(spark, data_dir), targets_of(spark, data_dir))


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feed ingest set aside: unusable payloads and records per reason."""
    tagged = tagged_feed(feed_of(spark, data_dir)).filter("kind != 'line'")
    return versions.quarantine_summary(tagged)

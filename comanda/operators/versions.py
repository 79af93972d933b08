"""Check-day versions of the sales feed and their merge into the snapshot.

A check-day group is (company, check_id, year, month, day), null equal to
null.  The feed resends whole groups; the current version of a group is all
records of the latest payload holding it (greatest fetched_at, then feed_id).
The winner is a window maximum over the group, so the records pass through
one shuffle and the expensive parse upstream runs once; the merge reuses that
same shuffle for the set of replaced groups.  A group's rows are buffered by
the window operator, which spills to disk, so even an outsized group
completes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import calendar_date
from comanda.functions.numeric import from_units, sum_units
from comanda.model import GROUP_KEY
from comanda.sources.tables import tasks_for

SNAPSHOT_COLUMNS = ("check_id", "company", "year", "month", "day", "date_text", "category",
                    "qty", "net", "service")
#: Merged lines are sorted by group and again by month, so a task gets fewer than elsewhere.
LINES_PER_TASK = 500_000


def _key_match(left: DataFrame, right: DataFrame, prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in GROUP_KEY])


def current_versions(records: DataFrame) -> DataFrame:
    """Records of every group's current version; superseded versions drop out."""
    latest = F.max(F.struct("fetched_at", "feed_id")).over(Window.partitionBy(*GROUP_KEY))
    return (records.withColumn("_latest", latest)
            .filter(F.col("feed_id") == F.col("_latest.feed_id")).drop("_latest"))


def newer_versions(records: DataFrame, applied: DataFrame) -> DataFrame:
    """Records of every group's current version, unless that or a later one is ``applied`` already.

    ``applied`` has the group key, fetched_at and feed_id of the version each group had so far.
    It passes through the same shuffle as the records.
    """
    group, version = Window.partitionBy(*GROUP_KEY), F.struct("fetched_at", "feed_id")
    marks = applied.select(*GROUP_KEY, "fetched_at", "feed_id", F.lit(True).alias("_applied"))
    both = records.withColumn("_applied", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    ranked = both.withColumns({"_latest": F.max(version).over(group), "_known": F.max(F.when(F.col("_applied"), version)).over(group)})
    newer = F.coalesce(F.col("_latest") > F.col("_known"), F.lit(True))
    return ranked.filter(~F.col("_applied") & (version == F.col("_latest")) & newer).drop("_applied", "_latest", "_known")


def replace_groups(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """The snapshot, its columns unchanged, with the groups of ``current`` replaced by those records, amounts as doubles."""
    keys = current.select(*[F.col(c).alias(f"w_{c}") for c in GROUP_KEY]).distinct()
    kept = snapshot.join(keys, _key_match(snapshot, keys, "w_"), "left_anti")
    return kept.unionByName(_as_lines(current, snapshot.columns))


def replace_groups_by_day(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """What ``replace_groups`` gives, in ranges of days that can be written month by month as they are.

    Everything is shuffled once, and a task gets about the same number of lines however large the
    tables are.  Both are read several times to find the ranges: give stored or persisted ones.
    """
    both = snapshot.withColumn("_fresh", F.lit(False)).unionByName(_as_lines(current, snapshot.columns).withColumn("_fresh", F.lit(True)))
    placed = both.repartitionByRange(tasks_for(both, LINES_PER_TASK), "year", "month", "day", "company", "check_id")
    newest = placed.withColumn("_replaced", F.max("_fresh").over(Window.partitionBy(*GROUP_KEY)))
    return newest.filter(F.col("_fresh") | ~F.col("_replaced")).select(*snapshot.columns)


def _as_lines(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.select(*[F.col(c).cast("double").alias(c) if c in ("qty", "net", "service") else F.col(c) for c in columns])


def merge_into_snapshot(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Snapshot lines of groups the feed never mentions, plus every group's current version.

    Amounts come out as doubles, like the snapshot's.  Merging the same feed
    into the result again changes nothing.
    """
    return replace_groups(snapshot.select(*SNAPSHOT_COLUMNS), current_versions(records))


def lateness_profile(records: DataFrame) -> DataFrame:
    """Records and payloads by days between the sale date and the fetch date.

    Distinct payloads are counted by grouping on (lateness, feed_id) first.
    """
    ymd = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    sale = F.when(F.col("year").between(1, 9999), F.try_to_date(ymd, "yyyy-MM-dd"))
    dated = records.select("feed_id", F.date_diff(F.to_date("fetched_at"), sale).alias("lateness_days"))
    per_payload = (dated.filter(F.col("lateness_days").isNotNull())
                   .groupBy("lateness_days", "feed_id").agg(F.count(F.lit(1)).alias("n")))
    return per_payload.groupBy("lateness_days").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("payloads")
    ).select(F.col("lateness_days").cast("int").alias("lateness_days"), "records", "payloads")


def feed_partner_daily(current: DataFrame, partners) -> DataFrame:
    """Guests and net per company, day and partner over current versions."""
    keys = ["company", "year", "month", "day"]
    own = current.filter(F.col("category").isin(list(partners))).dropna(subset=keys)
    agg = own.groupBy(*keys, F.col("category").alias("partner")).agg(
        sum_units("qty").alias("pax"), sum_units("net").alias("net"))
    return agg.select(*keys, "partner", from_units("pax").alias("pax"), from_units("net").alias("net"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined payloads and records per kind and reason, with the fetches they came from."""
    per_fetch = quarantine.groupBy("kind", "reason", "feed_id").agg(F.count(F.lit(1)).alias("n"))
    return per_fetch.groupBy("kind", "reason").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("payloads"))


def refetch_list(lines: DataFrame, records: DataFrame, first: dt.date, last: dt.date, closing_hour: int = 18) -> DataFrame:
    """Company days of a span whose closing fetch never arrived, days without any record included.

    A day is closed once a record of it was fetched on the same day at ``closing_hour`` or later; what
    comes on later days are single late checks.  Companies are those of lines and records.
    """
    dated = records.withColumn("sale_date", calendar_date()).dropna(subset=["company", "sale_date"])
    closing = (F.to_date("fetched_at") == F.col("sale_date")) & (F.hour("fetched_at") >= closing_hour)
    days = dated.groupBy("company", "sale_date").agg(
        F.count("*").alias("records"), F.max("fetched_at").alias("last_fetched_at"), F.max(closing).alias("closed"))
    companies = lines.select("company").union(records.select("company")).dropna().distinct()
    span = companies.select("company", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
    return span.join(days, ["company", "sale_date"], "left").where(~F.coalesce("closed", F.lit(False))).select(
        "company", "sale_date", F.coalesce("records", F.lit(0).cast("long")).alias("records"), "last_fetched_at")

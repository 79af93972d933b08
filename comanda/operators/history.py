"""Every fetched version of each check-day group, with the time for which it was valid.

A version is kept as its distinct lines, each with how often it occurs now (``times``) and occurred in
the version before (``times_before``).  A line that a version dropped stays in it with ``times`` 0.  So
one table answers both what a check held at some moment and what a fetch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.numeric import from_units, sum0, units
from comanda.model import GROUP_KEY
from comanda.sources.tables import tasks_for

#: What makes two lines equal; their date text does not count.
CONTENT = ("category", "qty", "net", "service")
AMOUNTS = CONTENT[1:]
#: Comparing versions takes several sorts at once, so a task gets fewer lines than elsewhere.
LINES_PER_TASK = 250_000


def line_history(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The distinct lines of every version of every group.

    A group starts from its lines in ``snapshot``, if any, and each payload of ``records`` that holds
    it follows, by fetched_at and feed_id.  A version equal to the one before is left out.

    Lines are shuffled once, into ranges of days, and all steps work within these: the result can be
    written month by month as it is.
    """
    version = ("fetched_at", "feed_id")
    amounts = {c: F.col(c).cast("double") for c in AMOUNTS}
    first = snapshot.select(*GROUP_KEY, *CONTENT, F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("long").alias("feed_id"))
    fetched = records.select(*GROUP_KEY, *CONTENT, *version)
    lines = first.withColumns(amounts).unionByName(fetched.withColumns(amounts))
    counted = (lines.repartitionByRange(tasks_for(lines, LINES_PER_TASK), "year", "month", "day", "company", "check_id")
               .groupBy(*GROUP_KEY, *version, *CONTENT).agg(F.count("*").alias("times")))

    # Versions are numbered backwards at first (``age``, 1 for the newest), so that one order of the lines
    # serves all steps that compare versions. It begins with the month, in which the result is written.
    key = ("year", "month", "day", "company", "check_id")
    group = Window.partitionBy(*key)
    same_line = Window.partitionBy(*key, *CONTENT).orderBy("age")
    newest_first = group.orderBy(*[F.desc(c) for c in version])
    placed = counted.withColumn("age", F.dense_rank().over(newest_first)).withColumns({
        "times_before": F.when(F.lead("age").over(same_line) == F.col("age") + 1, F.lead("times").over(same_line)).otherwise(0),
        "next_age": F.lag("age").over(same_line)})
    dropped = (F.col("age") > 1) & ~F.col("next_age").eqNullSafe(F.col("age") - 1)
    here = F.struct("age", "times", "times_before", *version)
    after = F.struct((F.col("age") - 1).alias("age"), F.lit(0).cast("long").alias("times"), F.col("times").alias("times_before"),
                     F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("long").alias("feed_id"))
    changes = placed.select(*GROUP_KEY, *CONTENT, F.inline(F.when(dropped, F.array(here, after)).otherwise(F.array(here))))

    one = Window.partitionBy(*key, "age")
    changed = F.max(F.col("times") != F.col("times_before")).over(one)
    kept = changes.withColumns({"changed": changed, **{c: F.max(c).over(one) for c in version}}).where("changed")
    by_age = group.orderBy("age")
    newer = by_age.rangeBetween(Window.unboundedPreceding, -1)
    numbered = kept.withColumns({"rank": F.dense_rank().over(by_age), "valid_to": F.last("fetched_at").over(newer)})
    return numbered.select(*GROUP_KEY, (F.max("rank").over(group) - F.col("rank") + 1).alias("version"), F.col("fetched_at").alias("valid_from"), "valid_to",
                           "feed_id", *CONTENT, "times", "times_before")


def version_summary(history: DataFrame) -> DataFrame:
    """One row for each version: its lines and amounts, and how many lines it gained and lost."""
    gained = F.col("times") - F.col("times_before")
    total = lambda c: from_units(sum0(units(c) * F.col("times"))).alias(c)
    return history.groupBy(*GROUP_KEY, "version", "valid_from", "valid_to", "feed_id").agg(
        F.sum("times").alias("lines"), total("net"), total("service"),
        F.sum(F.greatest(gained, F.lit(0))).alias("lines_added"), F.sum(F.greatest(-gained, F.lit(0))).alias("lines_removed"))


def lines_at(history: DataFrame, moment) -> DataFrame:
    """The check lines as they were known at a moment, repeated lines included."""
    moment = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return (history.where(valid & (F.col("times") > 0))
            .select(*GROUP_KEY, *CONTENT, F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).drop("col"))

"""The versions of each check against a plain replay of the fetches, made up for the test."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from comanda.model import CHECK_LINES_SCHEMA, SALES_FEED_SCHEMA
from comanda.operators import history
from comanda.plans import feed_ingest
from comanda.sources.editions import Editions
from tests.test_editions import T0, fetch, rec

KEY = ("company", "check_id", "year", "month", "day")


def replayed(snapshot, fetches):
    """Group -> its versions as (feed id, counted lines), by going through the fetches in order."""
    found = collections.defaultdict(list)
    for check, company, year, month, day, _, *content in snapshot:
        group = found[company, check, year, month, day]
        group or group.append((None, collections.Counter()))
        group[0][1][tuple(content)] += 1
    for number, records in fetches:
        new = collections.defaultdict(collections.Counter)
        for r in records:
            new[r["Empresa"], str(r["conta"]), r["Ano"], r["Mes"], r["Dia"]][r["Categoria"], 1.0, r["TotalLiq"], None] += 1
        for group, lines in new.items():
            if not found[group] or found[group][-1][1] != lines:
                found[group].append((number, lines))
    return found


def summarised(found):
    out = {}
    for group, versions in found.items():
        before = collections.Counter()
        for i, (number, lines) in enumerate(versions):
            moment = lambda n: n and T0 + dt.timedelta(hours=n)
            out[*group, i + 1] = (moment(number), moment(versions[i + 1][0]) if i + 1 < len(versions) else None, number, lines.total(),
                                  float(sum(c[2] * n for c, n in lines.items())), (lines - before).total(), (before - lines).total())
            before = lines
    return out


def summary(df):
    return {tuple(r[c] for c in (*KEY, "version")): (r.valid_from, r.valid_to, r.feed_id, r.lines, r.net, r.lines_added, r.lines_removed)
            for r in history.version_summary(df).collect()}


def test_versions_match_a_replay_in_any_order_of_arrival(spark, tmp_path):
    dice = random.Random(5)
    line = lambda: rec(dice.randint(1, 3), float(dice.randint(1, 2)), month=dice.choice([1, 2, None]), company=dice.choice(["U1", None]))
    fetches = [(n, [line() for _ in range(dice.randint(1, 9))]) for n in range(1, 15)]
    snapshot = [("1", "U1", 2026, 1, 5, "x", "Tche", 1.0, 1.0, None)] * 2 + [("1", "U1", 2026, 2, 5, None, "Tche", 1.0, 2.0, None),
                                                                           ("8", None, 2024, None, 5, None, None, None, 3.0, None)]
    spark.createDataFrame(snapshot, CHECK_LINES_SCHEMA).write.parquet(str(tmp_path / "lines"))
    tables = Editions(spark, str(tmp_path / "tables"), {"check_lines": str(tmp_path / "lines")})
    landed = []
    for part in (fetches[::3], fetches[1::3], fetches[2::3]):
        landed += part
        feed = spark.createDataFrame([fetch(n, *records) for n, records in part], SALES_FEED_SCHEMA)
        assert summary(feed_ingest.keep_history(tables, feed)) == summarised(replayed(snapshot, sorted(landed, key=lambda f: f[0])))
    edition = tables.newest()
    again = spark.createDataFrame([fetch(n, *records) for n, records in fetches], SALES_FEED_SCHEMA)
    kept = feed_ingest.keep_history(tables, again)
    assert tables.newest() == edition

    known = replayed(snapshot, fetches[:7])
    now = collections.Counter(tuple(r) for r in history.lines_at(kept, T0 + dt.timedelta(hours=7, minutes=30)).collect())
    assert now == collections.Counter({(*group, *content): n for group, versions in known.items() for content, n in versions[-1][1].items()})


def test_lines_are_shuffled_once(spark):
    snapshot = spark.createDataFrame([("1", "U1", 2026, 1, 5, "x", "Tche", 1.0, 1.0, None)], CHECK_LINES_SCHEMA)
    records = snapshot.withColumns({"fetched_at": F.lit(T0).cast("timestamp_ntz"), "feed_id": F.lit(1).cast("long")})
    plan = history.line_history(snapshot, records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_few_sorts_hold_the_lines_and_writing_by_month_adds_none(spark):
    snapshot = spark.createDataFrame([("1", "U1", 2026, 1, 5, "x", "Tche", 1.0, 1.0, None)], CHECK_LINES_SCHEMA)
    records = snapshot.withColumns({"fetched_at": F.lit(T0).cast("timestamp_ntz"), "feed_id": F.lit(1).cast("long")})
    by_month = history.line_history(snapshot, records).sortWithinPartitions("year", "month")
    assert by_month._jdf.queryExecution().executedPlan().toString().count("Sort [") == 3

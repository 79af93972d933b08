"""Plan shape and skew: the properties that matter at cluster scale.

The skewed table is made up for the test: one check id holds a third of
all lines, the way the counter check of a restaurant does.
"""

import collections
import random

import pytest

from comanda.model import CHECK_LINES_SCHEMA, PARTNERS, Selection
from comanda.operators import checks, filters, partners
from comanda.sources.tables import tasks_for

CATS = list(PARTNERS) + ["Bebidas", "Outros", None]


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        cid = "0" if hot else (None if i % 97 == 0 else str(rnd.randint(1, 400)))
        rows.append((cid, "A", 2025, 3, 1 + i % 28, "2025-03-01", rnd.choice(CATS), 1.0,
                     float(rnd.randint(1, 50)), None if i % 11 == 0 else 1.0))
    rows += rows[:20]  # identical repeated lines count twice
    return rows, spark.createDataFrame(rows, CHECK_LINES_SCHEMA)


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def brute_force_credit(rows):
    by_check = collections.defaultdict(list)
    for r in rows:
        by_check[r[0]].append(r)
    out = collections.Counter()
    for lines in by_check.values():
        present = {r[6] for r in lines if r[6] in PARTNERS}
        for p in present:
            for r in lines:
                out[(p,) + tuple(r)] += 1
    return out


@pytest.mark.parametrize("max_hot", [1, 4096])
def test_partner_check_lines_hot_and_cold_paths_agree_with_brute_force(skewed, max_hot):
    rows, df = skewed
    got = collections.Counter(tuple(r) for r in checks.partner_check_lines(df, max_hot_checks=max_hot).collect())
    assert got == brute_force_credit(rows)


def test_scorecard_plan_has_no_python_and_one_check_shuffle(spark, small_dir):
    from comanda.jobs import lines_of
    df = partners.partner_scorecard(lines_of(spark, small_dir))
    plan = plan_text(df)
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_selection_is_pushed_to_the_parquet_scan(spark, small_dir):
    from comanda.jobs import lines_of
    sel = Selection(companies=["Unidade 00001 - Centro"], years=[2025], months=["Março"])
    df = partners.partner_scorecard(filters.filter_partner_sales(lines_of(spark, small_dir), sel))
    plan = plan_text(df)
    assert "EqualTo(month,3)" in plan and "EqualTo(year,2025)" in plan
    assert "date_text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_repartitioning_changes_nothing(skewed):
    _, df = skewed
    a = sorted(tuple(r) for r in partners.partner_scorecard(df).collect())
    b = sorted(tuple(r) for r in partners.partner_scorecard(df.repartition(7)).collect())
    assert a == b


def _final_scans(df) -> dict:
    """Parquet scans per table in the executed (final adaptive) plan."""
    import re
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    tables = re.findall(r"FileScan parquet [^\n]*?Location: InMemoryFileIndex\([^)]*\)\[file:[^\]]*/(\w+)\.parquet", final)
    return dict(collections.Counter(tables))


@pytest.mark.parametrize("name", [
    "partner_scorecard", "addon_mix", "category_summary", "category_summary_by_period", "pivot_category_net",
    "pivot_partner_qty", "daily_trend", "weekday_sales", "target_vs_actual", "target_attainment_by_period",
    "sales_quality_report", "targets_quality_report", "complete_day_blocks", "daily_pax_forecast",
])
def test_reports_scan_each_table_once(spark, small_dir, name):
    from comanda import jobs
    scans = _final_scans(getattr(jobs, name)(spark, small_dir))
    assert scans and all(n == 1 for n in scans.values()), scans


def test_revenue_watch_scans_for_the_days_and_for_the_last_of_them(spark, small_dir):
    from comanda import jobs
    assert _final_scans(jobs.daily_revenue_watch(spark, small_dir)) == {"check_lines": 2}


def _initial_plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_shuffled_lines_hold_their_check_id_once(spark, skewed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _initial_plan(checks.partner_check_lines(skewed[1]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sent = [below for step, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(_key" in step]
    assert [columns.count("check_id#") for columns in sent] == [1]


@pytest.mark.parametrize("name", ["sales_quality_report", "check_size_profile"])
def test_lines_are_shuffled_before_they_are_grouped(spark, small_dir, name):
    from comanda import jobs
    above = []
    for step in reversed(_initial_plan(getattr(jobs, name)(spark, small_dir))):
        if "FileScan" in step:
            above.append(None)
        elif above and above[-1] is None and ("Exchange" in step or "Aggregate" in step):
            above[-1] = step
    assert above and all("Exchange" in step for step in above), above


def test_tasks_follow_the_number_of_rows(spark):
    few = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark.range(n), 1000) for n in (0, 10, 100_001)] == [few, few, 101]

"""The command-line runner lists the jobs and runs one into a fresh folder."""

import os
import tempfile

from comanda.__main__ import available, main
from comanda.operators import partners


def test_every_job_takes_a_data_folder():
    jobs = available()
    assert "partner_scorecard" in jobs and "lines_of" not in jobs
    assert len(jobs) > 60


def test_run_writes_the_result(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="comanda-cli-"), "scorecard")
    assert main(["run", "partner_scorecard", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 4
    assert main(["run", "no_such_job", small_dir, out]) == 2
    assert main(["list"]) == 0 and "partner_scorecard" in capsys.readouterr().out


def test_page_for_one_month(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="comanda-cli-"), "page")
    assert main(["run", "partner_page_report", small_dir, out, "--year", "2025", "--month", "Janeiro"]) == 0
    sales = spark.read.parquet(os.path.join(small_dir, "check_lines.parquet"))
    month = sales.where("year = 2025 and month = 1")
    expected = partners.gross_total(month).collect()
    assert spark.read.parquet(f"{out}/gross_total").collect() == expected != partners.gross_total(sales).collect()
    assert spark.read.parquet(f"{out}/scorecard").count() == 4
    assert main(["run", "partner_scorecard", small_dir, out, "--year", "2025"]) == 2

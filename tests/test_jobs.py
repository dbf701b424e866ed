"""The job table names every job once, and the command line runs one."""

import os

from ashpanel import __main__ as cli
from ashpanel.jobs import JOBS


def test_job_table_is_complete():
    assert len(JOBS) == 96
    assert all(callable(job) for job in JOBS.values())


def test_command_line_writes_a_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "panel")
    cli.main(["yearly_panel", small_dir, "--output", out])
    assert spark.read.parquet(out).columns[:2] == ["Area_Code", "Year"]


def test_command_line_lists_and_explains(spark, small_dir, capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    cli.main(["top_areas_by_deaths", small_dir, "--explain"])
    assert "WindowGroupLimit" in capsys.readouterr().out

"""The command-line entry: listing jobs and running one to a Parquet folder."""

from __future__ import annotations

import subprocess
import sys

import pyarrow.parquet as pq

from shoplake.__main__ import available_jobs


def test_list_names_every_job(capsys):
    from shoplake.__main__ import main

    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(available_jobs()) and "report_finance" in printed and "apply" not in printed


def test_run_one_job_to_parquet(sf0001, tmp_path):
    out = tmp_path / "finance"
    done = subprocess.run(
        [sys.executable, "-m", "shoplake", "report_finance", sf0001, "--output", str(out)],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.column_names[:3] == ["year", "month", "parent_category_id"] and table.num_rows > 0

"""The command-line runner finds a job by name and runs it over a folder."""

from __future__ import annotations

import pytest

from quayside.__main__ import find_job, main


def test_runner_runs_a_job(spark, data_dir, capsys):
    assert main(["top_ports", f"{data_dir}/sf0.001"]) == 0
    assert "top_ports: 10 rows" in capsys.readouterr().out


def test_unknown_jobs_are_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_jobs_can_be_listed(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"investment_insights", "event_batch_load", "export_batch_load", "alert_digest"} <= set(names)
    assert "export_fact" in names and "direct_append" not in names

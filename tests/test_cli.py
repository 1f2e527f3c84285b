"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from comanda import cli
from tests.support.datasets import read_rows


def parse_options(*argv):
    return vars(cli.build_parser().parse_args(argv))


def test_options_match_job_signatures():
    assert parse_options("store_demand_forecast", "d", "--first-day", "2025-06-02")[
        "first_day"
    ] == date(2025, 6, 2)
    assert parse_options("store_lead_time_pages", "d", "--page", "3")["page"] == 3
    options = parse_options(
        "analytics_refresh",
        "d",
        "--export-times",
        "2025-06-01T02:00",
        "2025-06-02T02:00",
    )
    assert options["export_times"] == [datetime(2025, 6, 1, 2), datetime(2025, 6, 2, 2)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_result_is_shown_and_saved_but_never_overwritten(
    spark, odd, out, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    command = ["orders_per_store", odd.path, "--store", "007", "--save", str(out)]
    cli.main(command)
    assert "|007" in capsys.readouterr().out
    assert [row["local_id"] for row in read_rows(out)] == ["007"]
    with pytest.raises(SystemExit):
        cli.main(command)

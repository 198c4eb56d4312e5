"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from tests.support import (
    to_multiset,
    collect_multiset,
    write_file,
    write_rows,
    write_tables,
)
from trialweave import cli
from trialweave.streaming.jobs import stream_daily_scans

SCANS = [
    {
        "slide_id": day,
        "barcode": f"B{day}",
        "file_path": "2020/a",
        "scan_date": datetime(2020, 1, day),
    }
    for day in (1, 5)
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_shows_jobs_with_their_parameters(capsys):
    cli.main(["list"])
    assert "run subject_status [study_ids] [run_date]" in capsys.readouterr().out


def test_run_passes_typed_parameters_and_writes_the_result(spark, tmp_path):
    tables = write_tables(tmp_path / "in", slides=SCANS)
    param_args = "--set prefix=2020 --set run_date=2020-01-08 --set lookback_days=3"
    output_args = f"--result {tmp_path}/out --format csv"
    cli.main(f"run recent_scans --tables {tables} {output_args} {param_args}".split())
    assert collect_multiset(
        spark.read.csv(f"{tmp_path}/out", header=True), "barcode"
    ) == to_multiset([("B5",)])


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    write_rows(tmp_path / "in" / "slides" / "0.parquet", "slides", SCANS)
    cli.main(
        f"stream stream_daily_scans --arrivals {tmp_path}/in --location {tmp_path}/out".split()
    )
    assert (
        stream_daily_scans(spark, f"{tmp_path}/in", f"{tmp_path}/out").read().count()
        == 2
    )


def test_crawl_lists_multiple_roots(tmp_path, capsys):
    write_file(tmp_path / "a" / "_first.csv", "")
    write_file(tmp_path / "b" / ".second", "")
    cli.main(["crawl", f"{tmp_path}/a", f"{tmp_path}/b"])
    stdout = capsys.readouterr().out
    assert "_first.csv" in stdout and ".second" in stdout


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run recent_scans --tables t --set days=3", "no parameter days"),
        ("run recent_scans --tables t --set run_date=today", "must be a date or JSON"),
        (
            "stream stream_unseen_scans --arrivals a --location l",
            "needs --set for tables",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert complaint in capsys.readouterr().err


def test_expired_lists_old_versions_without_deleting_them(tmp_path, capsys):
    for month in range(1, 5):
        write_file(
            tmp_path / f"version_number={month}" / "_SUCCESS",
            "",
            datetime(2024, month, 1),
        )
    cli.main(["expired", str(tmp_path), "--keep-versions", "3"])
    assert capsys.readouterr().out.split() == [f"{tmp_path}/version_number=1"]
    assert len(list(tmp_path.iterdir())) == 4

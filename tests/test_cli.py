"""Tests for the command-line interface."""

from datetime import date

import pytest

from jobledger import cli
from tests.support import search, values, write_tables


def parse_job_arguments(command_line):
    return cli.build_job_kwargs(cli.build_parser().parse_args(command_line.split()))


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("job_tracker --data-dir in")
    assert "--out-dir" in capsys.readouterr().err


def test_runs_job_and_writes_result(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "in", searches=[search(1, None, max_pages=1)])
    cli.main(
        [
            "search_requests",
            "--data-dir",
            input_dir,
            "--defaults-query",
            "cooks",
            "--result-dir",
            f"{tmp_path}/result",
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert values(result_df, "url") == [
        ("https://jobs.example.com/cooks?page=1&daterange=1",)
    ]

"""Tests for the command-line interface."""

from datetime import date

import pytest

from riskloom import cli
from riskloom.plans import training
from riskloom.sources.schemas import BARS
from tests.helpers import day, land, to_sorted_tuples


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    args = cli.build_parser().parse_args(
        "tune_var_model --data-dir in --depths 3 5".split()
    )
    assert (args.job, args.depths, args.run_date) == (
        training.tune_var_model,
        [3, 5],
        date.today(),
    )
    args = cli.build_parser().parse_args(
        "training_set --data-dir in --legacy --run-date 2025-01-06".split()
    )
    assert (args.legacy, args.run_date, args.price_csv) == (True, day(0), None)
    args = cli.build_parser().parse_args(
        "model_registry --data-dir in --releases v2:all:2025-01-06".split()
    )
    assert args.releases == [training.Release("v2", "all", day(0))]


def test_runs_job_and_saves_result(spark, data_dir, out_dir):
    land(data_dir, BARS, [(1, "A", day(0)), (2, "B", day(0))])
    cli.main(
        ["price_series", "--data-dir", data_dir, "--tickers", "A", "--save", out_dir]
    )
    assert to_sorted_tuples(spark.read.parquet(out_dir), "ticker", "bar_no") == [
        ("A", 1)
    ]

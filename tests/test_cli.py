"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from affinity.cli import build_parser, main
from affinity.jobs import JOBS
from affinity.plans.friends import friend_suggestions


def test_every_job_is_listed_and_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        assert f"  {name} " in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "DATA_DIR" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        "als_cross_validation data --reg-lambdas 1 0.5 --folds 4 --conf a=b=c".split()
    )
    assert (options.reg_lambdas, options.folds, options.rank) == ([1.0, 0.5], 4, 10)
    assert options.conf == [("a", "b=c")]


def test_runs_job_with_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    options = "--movie-id 3 --occupation writer --min-rating 2.5".split()
    assert (
        main(
            [
                "friend_suggestions",
                odd_dir,
                *options,
                "--save-to",
                f"{tmp_path}/friends",
            ]
        )
        == 0
    )
    captured = capsys.readouterr()
    assert captured.out.split()[:2] == ["user_id", "age"]
    assert "Suggested friends" in captured.err
    expected = friend_suggestions(
        spark, odd_dir, movie_id=3, occupation="writer", min_rating=2.5
    ).collect()
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/friends").collect())
        == sorted(expected)
        != []
    )


def test_malformed_input_logs_error_and_returns_nonzero_exit_code(
    spark, odd_dir, caplog
):
    assert main(["load_tab_ratings", odd_dir, "20170401", "--strict"]) == 1
    assert "load_tab_ratings failed: line odd:7: bad user_id" in caplog.text

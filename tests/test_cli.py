from datetime import date

import pytest

from shelfwise import cli


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and job_name in capsys.readouterr().out


def test_arguments_are_parsed_as_job_parameter_types():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["recommend_products", "shop", "--cutoff", "2022-05-01", "--k", "3"]
    )
    assert (args.data_dir, args.cutoff, args.k) == ("shop", date(2022, 5, 1), 3)
    assert parser.parse_args(["find_by_id", "shop", "7", "123"]).ids == [7, 123]
    assert parser.parse_args(["daily_rating", "shop", "--asin", "007"]).asin == "007"


def test_result_is_printed_or_exported_to_csv(spark, folders, tmp_path, capsys):
    cli.main(["find_by_id", folders["odd"], "123"])
    assert "0000000123" in capsys.readouterr().out
    cli.main(
        [
            "stream_top_reviewers",
            folders["odd"],
            "--k",
            "1",
            "--files-per-batch",
            "1",
            "--csv",
            str(tmp_path),
        ]
    )
    assert (
        next(tmp_path.glob("stream_top_reviewers/*.csv"))
        .read_text("utf-8")
        .startswith("product_group,place,")
    )

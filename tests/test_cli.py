from datetime import UTC, date, datetime

import pytest

from quayside import cli
from tests.support import START, land, make_listing, tuples


def parse(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_as_job_parameter_types():
    options = parse("price_report in --out-dir out --tickers A B --dates 2025-01-06")
    assert (options["tickers"], options["dates"]) == (["A", "B"], [date(2025, 1, 6)])
    assert not options["currencies"]
    options = parse("learn_match_score in --cutoff 2024-11-01")
    assert options["cutoff"] == datetime(2024, 11, 1, tzinfo=UTC)


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        parse("price_report in")
    assert "--out-dir" in capsys.readouterr().err


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_commands():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"usage: quayside {name}" in capsys.readouterr().out


def test_save_option_writes_result_to_parquet(spark, data, out):
    land(data, "job_store", [make_listing("1", status="scored", match_score=5)])
    cli.main(["render_alerts", data, "--threshold", "5", "--save", out])
    assert tuples(spark.read.parquet(out), "job_id") == [("1",)]


def test_streaming_command_prints_result(data, out, capsys):
    land(data, "run_log", [{"run_id": 1, "league": "L", "started_at": START}])
    cli.main(["stream_run_health", data, "--out-dir", out, "--files-per-batch", "1"])
    assert "2025-01-06 12:00:00" in capsys.readouterr().out

"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from ledgerloom.cli import COMMANDS, build_parser, main
from ledgerloom.streaming.runtime import TriggerConfig
from tests.building import offer, sheet_row


def test_job_and_lookup_run_end_to_end(spark, land, out_dir, capsys):
    data_dir = land(nft_offers=[offer(drops=1234)], issuer_sheet=[sheet_row(1, "rA")])
    common_args = ["--out-dir", out_dir, "--hour", "2024-05-06-07"]
    main(["project_price_dump", "--data-dir", data_dir, "--show", "0", *common_args])
    assert capsys.readouterr().out == ""
    main(["find_project_price", "--issuer", "rA", "--taxon", "1", *common_args])
    assert "|2024-05-06-07|rA    |1    |1234.0" in capsys.readouterr().out


def test_command_parameters_are_parsed_as_typed_options():
    def parse_args(*argv):
        return build_parser().parse_args([*argv, "--data-dir", "in"])

    stream_args = parse_args(
        "ledger_summaries_stream",
        "--every",
        "5 seconds",
        "--summaries",
        "burns",
        "sales",
    )
    assert (stream_args.pace, stream_args.summaries) == (
        TriggerConfig("5 seconds"),
        ["burns", "sales"],
    )
    batch_args = parse_args("hourly_market_run", "--stage", "snapshot", "--rerun")
    assert (batch_args.stage, batch_args.rerun, batch_args.out_dir) == (
        "snapshot",
        True,
        None,
    )
    assert parse_args("top_holders", "--count", "3").count == 3


def test_data_dir_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["volume_rollup"])
    assert "--data-dir" in capsys.readouterr().err


def test_all_commands_are_documented_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = Path(__file__).parent.with_name("README.md").read_text()
    assert [
        name for name in COMMANDS if name not in help_text or f"`{name}`" not in readme
    ] == []

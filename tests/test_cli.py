from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from dockwatch import DEFAULTS, cli
from dockwatch.sources.validation import SchemaError
from tests.samples import write_single_incident_sources
from tests.support import rows_of


def test_job_runs_with_cli_settings(spark, tmp_path, state_dir):
    output = str(tmp_path / "result")
    path_args = [
        "--source",
        write_single_incident_sources(tmp_path),
        "--state",
        state_dir,
        "--output",
        output,
    ]
    rule_args = [
        "--clock",
        "2024-03-22T13:00",
        "--lookback-hours",
        "48",
        "--threshold",
        "1099.99",
    ]
    cli.main(
        [
            "damage_alert_job",
            *path_args,
            *rule_args,
            "--recipients",
            "dock@example.invalid",
        ]
    )
    ledger = spark.read.parquet(output).select(
        "total_damage_cost", "email_notified", "inserted_ts"
    )
    assert rows_of(ledger) == [(1100.0, True, datetime(2024, 3, 22, 13))]
    [message] = spark.read.parquet(f"{state_dir}/outbox").collect()
    assert message.recipients == "dock@example.invalid"
    assert "Over $1099.99" in message.html_body


def test_report_prints_to_stdout_without_output_dir(spark, empty_dir, capsys):
    cli.main(["pending_summary", "--source", empty_dir])
    assert "$0.00" in capsys.readouterr().out


def test_report_reads_ledger_from_state_dir(spark, tmp_path, state_dir, capsys):
    options = [
        "--source",
        write_single_incident_sources(tmp_path),
        "--state",
        state_dir,
        "--clock",
        "2024-03-20",
    ]
    with pytest.raises(FileNotFoundError):
        cli.main(["pending_summary", *options])
    cli.main(["ledger_insert_new", *options])
    cli.main(["pending_summary", *options])
    assert "$1,100.00" in capsys.readouterr().out


def test_command_fails_fast_on_invalid_schema(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "deals.parquet"))
    with pytest.raises(SchemaError, match="deals.dh_deal_status is missing"):
        cli.main(["active_rebate_vendors", "--source", str(tmp_path)])


def test_clock_defaults_to_now_and_other_settings_use_defaults():
    settings = cli.build_settings(
        cli.build_parser().parse_args(["damage_alerts", "--source", "in"])
    )
    assert abs(settings.clock - datetime.now()) < timedelta(minutes=1)
    assert vars(settings) == vars(DEFAULTS) | {"clock": settings.clock}


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        (["--threshold", "lots"], "invalid amount"),
        (["--clock", "2024-03-20T14:00+01:00"], "no time zone"),
        (["--source", "/no/such/folder"], "does not exist"),
        (["--output", "."], "exists already"),
    ],
)
def test_invalid_arguments_are_reported_before_writing(
    spark, empty_dir, tmp_path, capsys, mistake, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            ["notify_cycle", "--source", empty_dir, "--state", str(tmp_path), *mistake]
        )
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_stateful_job_requires_state_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["damage_alert_job", "--source", "in"])


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())

"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from nightfare.cli import find_jobs, main


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()
    assert descriptions["publish_prices"].startswith("The whole nightly run")


def test_runs_job_for_given_date_and_hotels(spark, messy, tmp_path):
    output_path = str(tmp_path / "pace")
    scope_args = ["--today", "2024-12-30", "--hotels", "4"]
    main(["occupancy_pace", "--source", messy, *scope_args, "--save", output_path])
    pace = pq.read_table(output_path).to_pydict()
    assert set(pace["hotel_id"]) == {4}
    assert str(min(pace["date_day"])) >= "2024-12-30"


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("forecast_weather --source in", "there is no job"),
        ("kpi_rollup", "needs --source or --database"),
        ("publish_to_database --source in --output out", "needs --database"),
        ("publish_prices --source in", "needs --output"),
        ("kpi_rollup --source in --landing new", "takes no --landing"),
        (
            "compact_price_history --source in --output out --hotels 1",
            "cannot be narrowed",
        ),
    ],
)
def test_reports_usage_errors_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err

"""Tests for running reports and streaming jobs from the CLI."""

import shutil

import pytest

from rentscope import cli
from rentscope.streaming.totals import read_crawl_health_totals
from tests.support import assert_rows_equal, run_reference_query


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in (
            *cli.SCHEDULED.values(),
            "rent_box_stats",
            "Box plots of monthly rent",
        )
    )


def test_report_is_printed_or_written_to_parquet(
    spark, tiny_tables, output_dir, capsys
):
    cli.main(["run", "panel_crawl_totals", "--input", tiny_tables])
    assert "success_percentage" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "latest_batch",
            "--input",
            tiny_tables,
            "--output",
            output_dir,
            "--run-time",
            "2024-07-01",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir), run_reference_query(tiny_tables, "latest_batch")
    )


def test_stream_processes_available_files_and_deduplicates_redelivered_records(
    spark, tiny_tables, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("first", "again"):
        shutil.copy(
            f"{tiny_tables}/crawl_responses.parquet", landing_dir / f"{name}.parquet"
        )
        cli.main(
            [
                "stream",
                "crawl_health",
                "--landing",
                str(landing_dir),
                "--input",
                tiny_tables,
                "--output",
                output_dir,
            ]
        )
    assert_rows_equal(
        read_crawl_health_totals(spark, output_dir),
        run_reference_query(tiny_tables, "stream_crawl_health"),
    )

"""End-to-end CLI tests, from feed ingestion to marts."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from reelmart.cli import main
from reelmart.sources.capture import RUN_DATE
from tests import made_up
from tests.comparing import to_tuples

DATE_ARG = f"--date={RUN_DATE}"


@pytest.fixture
def prefix() -> str:
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def run(spark, tmp_path, prefix):
    """Provide a CLI runner that uses per-test stores and returns the exit code and output rows."""
    store_args = [f"--root={tmp_path}/stores", f"--prefix={prefix}"]

    def run_command(command: str, *options: str) -> tuple[int, list[tuple]]:
        output = tmp_path / uuid.uuid4().hex
        extra_args = [] if command == "query" else store_args
        exit_code = main([command, *options, *extra_args, f"--output={output}"], spark)
        return exit_code, (
            sorted(to_tuples(pq.read_table(output))) if output.exists() else []
        )

    return run_command


@pytest.fixture
def capture(tmp_path) -> str:
    return made_up.write_capture(
        tmp_path / "capture",
        feed_responses=made_up.make_single_page_responses(),
        movie_records=[made_up.record(1, 9)],
    )


def test_ingest_writes_report_and_exits_with_code_one_on_failed_page(run, awkward_dir):
    exit_code, report = run(
        "ingest", DATE_ARG, f"--source={awkward_dir}/feed_responses.parquet"
    )
    assert (exit_code, len(report)) == (1, 5)


def test_commands_run_against_capture(run, capture, capsys):
    assert run("backfill", f"--data={capture}") == (0, [(RUN_DATE,)])
    assert run("stream", "language_share", f"--data={capture}") == (
        0,
        [("fr", "movie", 1, 100.0)],
    )
    assert len(run("query", "paged_feed_scan", f"--data={capture}")[1]) == 4
    assert run(
        "query", "paged_feed_scan", f"--data={capture}", "--date=2020-01-01"
    ) == (0, [])
    assert main(["list"]) == 0 and "top_content: " in capsys.readouterr().out

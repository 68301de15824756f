"""Test the JSON report and the CLI. Malformed input is synthetic."""

import gzip
import json
import re
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    line,
    read_table_rows,
    write_files,
)
from tollbook import analyze_paths, run_report
from tollbook.catalog import jobs
from tollbook.cli import main
from tollbook.plans.reports.file_report import read_report, read_report_fields

FIRST_LOG = f"{line(1.2, 'a')}\n{line(1.7, 'a')}\ncut off\n".encode()
SECOND_LOG = f"{line(4, 'b')}\n{line(4, 'b', header_size='-')}\n\n".encode()


@pytest.fixture
def logs(spark, tmp_path):
    return [
        str(path)
        for path in write_files(
            tmp_path / "logs",
            {"1.log": FIRST_LOG, "2.log.gz": gzip.compress(SECOND_LOG)},
        )
    ]


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out" / "report.json"


def run_report_command(input_paths, output_path, *options):
    exit_code = main(
        [
            "report",
            "--input",
            *map(str, input_paths),
            "--output",
            str(output_path),
            *options,
        ]
    )
    return exit_code, json.loads(output_path.read_text())


def test_report_includes_all_metrics_and_skipped_line_counts(logs, output):
    exit_code, report = run_report_command(
        logs, output, "--bytes", "--eps", "--lfip", "--mfip"
    )
    assert exit_code == 0
    assert re.fullmatch(r"\d+:\d\d:\d\d(\.\d+)?", report.pop("processing_time"))
    assert report == {
        "status_code": 200,
        "message": "Analyzed 3 records. Skipped malformed lines: 1 bad_header_size, 2 too_few_fields.",
        "operations": ["mfip", "lfip", "eps", "bytes"],
        "result": {
            "MFIP": {"value": "a", "count": 2},
            "LFIP": {"value": "b", "count": 1},
            "EPS": {"max": 2, "mean": 1.5, "min": 1},
            "BYTES": {"count": 303},
        },
    }


def test_rerun_overwrites_report_with_only_selected_metrics(spark, logs, output):
    run_report(spark, logs, output)
    _, report = run_report_command(logs + logs, output, "--bytes", "--mfip", "--bytes")
    assert report["operations"] == ["mfip", "bytes"]
    assert report["result"] == {
        "MFIP": {"value": "a", "count": 4},
        "BYTES": {"count": 606},
    }
    assert list(output.parent.iterdir()) == [output]
    expected_fields = [
        ("MFIP", "value", "a", None),
        ("MFIP", "count", None, 4.0),
        ("BYTES", "count", None, 606.0),
    ]
    assert_rows_equal(read_report_fields(spark, output), expected_fields)


@pytest.mark.parametrize("content", [b"", b"no record here\n"])
def test_report_with_no_valid_records(spark, tmp_path, output, content):
    report = run_report(spark, write_files(tmp_path, {"a.log": content}), output)
    assert report.result == {
        "MFIP": {},
        "LFIP": {},
        "EPS": {"max": 0, "mean": 0, "min": 0},
        "BYTES": {"count": 0},
    }
    assert_rows_equal(
        read_report(spark, output), [brute_force.compute_report_metrics([])]
    )


def test_no_operations_returns_400_even_when_file_is_missing(spark, output):
    exit_code, report = run_report_command(["missing.log"], output)
    assert (
        exit_code,
        report["status_code"],
        report["operations"],
        report["result"],
    ) == (1, 400, [], {})


def test_unknown_operation_or_no_input_returns_400(spark, logs, output):
    assert run_report(spark, logs, output, ["eps", "median"]).status_code == 400
    assert run_report(spark, [], output).status_code == 400


@pytest.mark.parametrize("name", ["missing.log", "broken.log.gz", "_broken.log.gz"])
def test_unreadable_file_fails_run_and_writes_error_report(
    logs, tmp_path, output, name
):
    write_files(tmp_path, {"broken.log.gz": FIRST_LOG, "_broken.log.gz": FIRST_LOG})
    exit_code, report = run_report_command([*logs, tmp_path / name], output, "--eps")
    assert (
        exit_code,
        report["status_code"],
        report["operations"],
        report["result"],
    ) == (1, 500, ["eps"], {})
    assert name in report["message"] and "\n" not in report["message"]


def test_unwritable_output_path_fails_run(logs, tmp_path):
    for output_path in (tmp_path, f"{logs[0]}/report.json"):
        assert (
            main(["report", "--input", *logs, "--output", str(output_path), "--eps"])
            == 1
        )


def test_malformed_lines_can_be_quarantined(spark, logs, output, tmp_path):
    run_report_command(logs[:1], output, "--eps", "--quarantine", str(tmp_path / "bad"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")),
        [(logs[0], "cut off", "too_few_fields")],
    )


def test_existing_quarantine_path_is_rejected_before_reading_logs(
    spark, output, tmp_path
):
    exit_code, report = run_report_command(
        ["missing.log"], output, "--eps", "--quarantine", str(tmp_path)
    )
    assert (exit_code, report["status_code"]) == (
        1,
        400,
    ) and "exists already" in report["message"]


def test_cli_defaults_to_report_command_and_logs_output_path(logs, output, caplog):
    assert main(["--input", *logs, "--output", str(output), "--mfip"]) == 0
    assert json.loads(output.read_text())["result"] == {
        "MFIP": {"value": "a", "count": 2}
    }
    assert str(output) in caplog.text


def test_multi_file_report_matches_brute_force(spark, data_dir, tmp_path, output):
    (log_dir := tmp_path / "logs").mkdir()
    write_files(
        log_dir,
        {
            row["file_path"]: row["file_bytes"]
            for row in read_table_rows(data_dir, "log_files")
        },
    )
    expected = [
        brute_force.compute_report_metrics(
            sum(brute_force.read_lines_by_file(data_dir).values(), [])
        )
    ]
    assert run_report(spark, log_dir, output).succeeded
    assert_rows_equal(read_report(spark, output), expected)
    assert_rows_equal(analyze_paths(spark, log_dir), expected)


def test_cli_runs_job_by_name(spark, realistic, tmp_path):
    assert (
        main(
            [
                "run",
                "daily_report",
                "--data",
                realistic,
                "--result",
                str(tmp_path / "days"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "days")), realistic, "daily_report"
    )


@pytest.mark.parametrize(
    ("job", "setting", "check"),
    [
        ("top_clients_per_day", "top=2", "max(place) = 2"),
        ("analyze_entries", "operations=bytes,eps", "max(size(array(*))) = 4"),
        ("hourly_load_forecast", "first_day=1970-01-02", "min(hour_start) = 86400"),
        (
            "automated_client_scores",
            "hold_out_from=2020-01-01T00:00Z",
            "every(split_name <> 'train')",
        ),
    ],
)
def test_cli_passes_settings_to_job(spark, realistic, tmp_path, job, setting, check):
    assert (
        main(
            [
                "run",
                job,
                "--data",
                realistic,
                "--set",
                setting,
                "--result",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).selectExpr(check).first()[0]


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["daily_report", "--state", "somewhere"],
        ["daily_report", "--set", "top=2"],
        ["top_clients_per_day", "--set", "top=many"],
    ],
)
def test_invalid_job_arguments_exit_with_usage_error(empty, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--data", empty])


def test_cli_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert re.search(
        r"^total_bytes +The bytes exchanged", capsys.readouterr().out, re.MULTILINE
    )


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| \[`(\w+)`]", jobs_doc, re.MULTILINE)) == sorted(
        jobs()
    )

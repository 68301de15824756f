"""Test jobs on archived files against brute-force references. Corrupt files are synthetic."""

import gzip
import json
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.support import (
    add_rows,
    assert_rows_equal,
    utc_datetime,
    interrupt_at_every_step,
    interrupted_after,
    line,
    explain_plan,
    read_table_rows,
    write_files,
)
from tollbook import OPERATIONS, analyze, list_files
from tollbook.operators.metrics import METRIC_COLUMNS
from tollbook.plans.quality.files import (
    file_quality_audit,
    find_overlaps,
    overlapping_files,
)
from tollbook.plans.reports.file_report import read_report
from tollbook.plans.reports.request_batch import analyze_request_batch
from tollbook.plans.upkeep.daily_table import DailyLogTable, load_daily_table
from tollbook.plans.upkeep.running_report import (
    FIRST_RUN_AT,
    IncrementalReport,
    incremental_report,
)
from tollbook.sources.layered import LayeredTable
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.storage import StoragePath
from tollbook.sources.tables import read_table


def test_file_quality_audit(spark, data_dir):
    expected = []
    for path, lines in brute_force.read_lines_by_file(data_dir).items():
        records = brute_force.parse_records(lines)
        seconds = [int(record.ts) for record in records]
        counts = (
            len(lines),
            len(records),
            len(lines) - len(records),
            sum("\ufffd" in text for text in lines),
        )
        time_range = min(seconds, default=None), max(seconds, default=None)
        expected.append(
            (path, *counts, *time_range, sum(record.size for record in records))
        )
    assert_rows_equal(file_quality_audit(spark, data_dir), expected)


def test_overlapping_files(spark, data_dir):
    lines_by_file = brute_force.read_lines_by_file(data_dir)
    valid_lines = {
        path: set(filter(brute_force.parse, lines))
        for path, lines in lines_by_file.items()
    }
    expected = [
        (
            a,
            b,
            len(valid_lines[a] & valid_lines[b]),
            len(valid_lines[a]),
            len(valid_lines[b]),
        )
        for a, b in combinations(sorted(valid_lines), 2)
        if valid_lines[a] & valid_lines[b]
    ]
    assert_rows_equal(overlapping_files(spark, data_dir), expected)


def test_find_overlaps_reports_all_pairs_in_large_group(spark):
    rows = [
        (f"{n:03}.log", f"{line(1)}\n{line(2)}\n{line(n + 10)}\n".encode())
        for n in range(300)
    ]
    overlaps_df = find_overlaps(
        spark.createDataFrame(rows, "file_path string, file_bytes binary")
    )
    assert_rows_equal(
        overlaps_df, [(a, b, 2, 3, 3) for (a, _), (b, _) in combinations(rows, 2)]
    )


def test_request_batch_computes_metrics_per_request(spark, data_dir):
    lines_by_file = brute_force.read_lines_by_file(data_dir)
    expected = []
    for request in read_table_rows(data_dir, "analysis_requests"):
        paths, operations, metrics = (
            request["input_paths"],
            request["operations"],
            [None] * 8,
        )
        if not paths or not operations or set(operations) - set(OPERATIONS):
            status = 400
        elif set(paths) - set(lines_by_file):
            status = 500
        else:
            status, values = 200, brute_force.compute_report_metrics(
                text for path in paths for text in lines_by_file[path]
            )
            metrics = [
                value if name.startswith(tuple(operations)) else None
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        expected.append((request["request_id"], status, *metrics))
    assert_rows_equal(analyze_request_batch(spark, data_dir), expected)


def test_corrupt_file_fails_only_requests_that_reference_it(spark, tmp_path):
    truncated_gzip = gzip.compress("\n".join(line(n) for n in range(30_000)).encode())[
        :-9
    ]
    contents = {
        "good.log": line(1).encode(),
        "empty.log": b"",
        "cut.log.gz": truncated_gzip,
        "plain.log.gz": b"text",
    }
    request_paths = [
        ["good.log"],
        ["empty.log"],
        ["good.log", "cut.log.gz"],
        ["plain.log.gz"],
        [],
    ]
    data_dir = add_rows(
        tmp_path / "data",
        log_files=[
            {"file_path": path, "delivered_at": utc_datetime(0), "file_bytes": data}
            for path, data in contents.items()
        ],
        analysis_requests=[
            {"request_id": n, "input_paths": paths, "operations": ["bytes", "lfip"]}
            for n, paths in enumerate(request_paths)
        ],
    )
    analyze_request_batch(spark, data_dir, tmp_path)
    responses = [
        json.loads(text)
        for part in tmp_path.glob("responses/*.json")
        for text in part.read_text().splitlines()
    ]
    responses.sort(key=lambda response: response["request_id"])
    assert [
        (response["status_code"], response["operations"], response["result"])
        for response in responses
    ] == [
        (
            200,
            ["lfip", "bytes"],
            {"LFIP": {"value": "10.0.0.1", "count": 1}, "BYTES": {"count": 101}},
        ),
        (200, ["lfip", "bytes"], {"LFIP": {}, "BYTES": {"count": 0}}),
        (500, ["lfip", "bytes"], {}),
        (500, ["lfip", "bytes"], {}),
        (400, [], {}),
    ]
    assert "cut.log.gz" in responses[2]["message"]


def stored_totals_by_outcome(data_dir):
    sizes = defaultdict(list)
    for text in sum(brute_force.read_lines_by_file(data_dir).values(), []):
        record = brute_force.parse(text)
        if record is None:
            sizes["rejected", None].append(None)
        elif 0 <= record.ts < 253_402_300_800:
            sizes["loaded", utc_datetime(record.ts).date()].append(record.size)
        else:
            sizes["undated", None].append(record.size)
    return [
        (*key, len(values), None if None in values else sum(values))
        for key, values in sizes.items()
    ]


def test_load_daily_table_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        assert_rows_equal(
            load_daily_table(spark, data_dir, tmp_path),
            stored_totals_by_outcome(data_dir),
        )


def test_files_loaded_by_path_support_daily_reports(spark, tmp_path):
    lines = [line(5, "a"), line(86_400, "b"), line(86_401, "b"), "cut off"]
    write_files(
        tmp_path / "logs", {"1.log.gz": gzip.compress("\n".join(lines).encode())}
    )
    table = DailyLogTable(spark, str(tmp_path / "table"))
    assert [table.load(list_files(spark, tmp_path / "logs")) for _ in range(2)] == [
        1,
        0,
    ]
    report_df = analyze(table.records.read(["1970-01-02"]), by=["log_day"])
    assert_rows_equal(
        report_df,
        [(utc_datetime(86_400).date(), *brute_force.compute_report_metrics(lines[1:]))],
    )


@pytest.mark.parametrize(
    "step",
    [(PartitionedTable, "replace"), (DailyLogTable, "_write")],
    ids=["listed", "written"],
)
def test_interrupted_load_resumes_after_new_files_arrive(
    spark, awkward, tmp_path, step
):
    files_df = read_table(spark, awkward, "log_files")
    table = DailyLogTable(spark, str(tmp_path))
    assert table.load(files_df.filter("file_path = 'a/access.log'")) == 1
    with interrupted_after(*step):
        table.load(files_df.filter("file_path LIKE 'a/%'"))
    assert table.load(files_df) == files_df.count() - 1
    assert_rows_equal(table.contents(), stored_totals_by_outcome(awkward))
    assert (
        table.quarantine.read()
        .filter("file_path IS NULL OR reason IS NULL OR line IS NULL")
        .isEmpty()
    )


def test_resuming_load_raises_when_pending_file_is_missing(spark, awkward, tmp_path):
    files_df = read_table(spark, awkward, "log_files")
    table = DailyLogTable(spark, str(tmp_path))
    with interrupted_after(DailyLogTable, "_write"):
        table.load(files_df)
    with pytest.raises(FileNotFoundError, match="a/access.log"):
        table.load(files_df.filter("file_path <> 'a/access.log'"))


def test_ledger_skips_earlier_deliveries_with_predicate_pushdown(
    spark, awkward, tmp_path
):
    files_df = read_table(spark, awkward, "log_files")
    ledger = FileLedger(spark, str(tmp_path))
    plans = []
    for batch_df in (
        files_df.filter(files_df["delivered_at"] < FIRST_RUN_AT),
        files_df,
    ):
        ledger.take_new(
            batch_df, lambda lines_df, batch_id: plans.append(explain_plan(lines_df))
        )
    assert "GreaterThanOrEqual(delivered_at,2024-03-11" in plans[1]
    assert "Join" not in plans[1]


def test_incremental_report(spark, data_dir):
    lines_by_file = brute_force.read_lines_by_file(data_dir)
    initial_paths = [
        row["file_path"]
        for row in read_table_rows(data_dir, "log_files")
        if row["delivered_at"] < FIRST_RUN_AT
    ]
    initial = brute_force.compute_report_metrics(
        text for path in initial_paths for text in lines_by_file[path]
    )
    final = brute_force.compute_report_metrics(sum(lines_by_file.values(), []))
    expected = [
        (1, len(initial_paths), *initial),
        (2, len(lines_by_file) - len(initial_paths), *final),
        (3, 0, *final),
    ]
    assert_rows_equal(incremental_report(spark, data_dir), expected)


def test_incremental_report_recovers_from_interruption_after_each_write(
    spark, awkward, tmp_path
):
    def run_job():
        return incremental_report(spark, awkward, tmp_path)

    assert (
        interrupt_at_every_step(
            run_job, (DataFrameWriter, "parquet"), (StoragePath, "write_text")
        )
        > 10
    )
    assert_rows_equal(run_job(), incremental_report(spark, awkward).collect())


@pytest.mark.parametrize(
    "step",
    [(StoragePath, "write_text", 2), (LayeredTable, "add")],
    ids=["written", "added"],
)
def test_incremental_report_resumes_without_rereading_old_files_or_double_counting(
    spark, tmp_path, step
):
    lines = [line(1, "a"), line(1.5, "b"), line(10**6, "b")]
    input_dir = tmp_path / "inbox"
    report = IncrementalReport(spark, str(tmp_path / "state"))
    (first_file,) = write_files(
        input_dir, {"1.log.gz": gzip.compress(lines[0].encode())}
    )
    report.update(list_files(spark, input_dir))
    first_file.write_bytes(b"would fail if it were read again")

    write_files(input_dir, {"2.log": lines[1].encode()})
    with interrupted_after(*step):
        report.update(list_files(spark, input_dir))
    write_files(input_dir, {"_3.log": lines[2].encode()})
    assert report.update(list_files(spark, input_dir)) == 2
    assert_rows_equal(
        read_report(spark, report.report_path),
        [brute_force.compute_report_metrics(lines)],
    )

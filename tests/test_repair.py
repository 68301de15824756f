"""Tests for repairing rejected log lines. The malformed lines are synthetic."""

from tests import brute_force
from tests.support import (
    MONDAY,
    assert_rows_equal,
    utc_datetime,
    make_entry,
    line,
    sql_rows,
)
from tollbook.operators.parse import FIELDS
from tollbook.plans.quality.repair import repair_lines, repaired_records


def run_repair(spark, lines):
    return repair_lines(spark.createDataFrame(zip(lines), "line string")).select(
        "faults", *FIELDS
    )


def test_each_fault_is_labeled_and_repaired(spark):
    valid_line = line(MONDAY + 0.25, response_size=1234567)
    cases = {
        valid_line.replace(" ", "\u00a0", 3): "odd_space",
        valid_line.replace(".25", ",25"): "decimal_comma",
        valid_line.replace(f"{MONDAY}.25", "2024-02-05T00:00:00.25Z"): "iso_time",
        valid_line.replace(
            f"{MONDAY}.25", "\t2024-02-05T01:30:00.250+01:30"
        ): "iso_time",
        valid_line.replace("1234567", "1,234,567"): "grouped_digits",
    }
    expected_fields = make_entry(MONDAY + 0.25, response_size=1234567).values()
    assert_rows_equal(
        run_repair(spark, cases),
        [(fault, *expected_fields) for fault in cases.values()],
    )


def test_skips_valid_and_unrecoverable_lines(spark):
    invalid_timestamps = [
        "2024-02-05T00:00:00",
        "2024-13-45T00:00:00Z",
        "1,707,091,200",
        "-",
    ]
    lines = [None, "", line(MONDAY), line(MONDAY, url="a\u00a0b"), line(MONDAY)[:50]]
    lines += [
        line(MONDAY, response_size=size)
        for size in ("-", "12.5", "12,5", "0,500", "3K")
    ]
    lines += [line(MONDAY).replace(f"{MONDAY}.0", ts) for ts in invalid_timestamps]
    assert run_repair(spark, lines).isEmpty()


def test_restores_corrupted_records_exactly(spark, realistic):
    records = [
        {name: row[name] for name in FIELDS}
        for row in sql_rows(realistic, "dated_lines")
    ]
    records = [
        record
        for record in records
        if min(record["header_size"], record["response_size"]) >= 0
    ]

    def to_corrupted_line(record):
        sizes = {name: f"{record[name]:,}" for name in ("header_size", "response_size")}
        return "\u2009".join(
            {**record, **sizes, "ts": utc_datetime(record["ts"]).isoformat()}.values()
        )

    assert_rows_equal(
        run_repair(spark, map(to_corrupted_line, records)).drop("faults"),
        map(dict.values, records),
    )


def test_repairs_only_rejected_lines(spark, data_dir):
    lines_by_id = {
        row["line_id"]: row["line"] for row in sql_rows(data_dir, "classified_lines")
    }
    repaired_ids = [
        row["line_id"] for row in repaired_records(spark, data_dir).collect()
    ]
    assert bool(repaired_ids) == bool(lines_by_id)
    assert not brute_force.parse_records(
        lines_by_id[line_id] for line_id in repaired_ids
    )

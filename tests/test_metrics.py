"""Test the MFIP, LFIP, EPS and bytes metrics on typed records. Malformed input is synthetic."""

import math
from itertools import combinations

import pytest

from tests.support import assert_rows_equal, line
from tollbook import OPERATIONS, analyze, parse_lines
from tollbook.operators.metrics import (
    validate_operations,
    merge_counts,
    compute_metrics,
    aggregate_counts,
)


def records(spark, rows):
    return spark.createDataFrame(
        rows, "client_ip string, ts double, header_size int, response_size int"
    )


@pytest.fixture
def three(spark):
    return records(
        spark,
        [("10.0.0.7", 5.1, 12, 300), ("10.0.0.7", 5.9, 8, 40), ("10.0.0.8", 9.0, 3, 4)],
    )


def test_computes_all_metrics_by_default(three):
    assert analyze(three).first().asDict() == {
        **{
            "mfip_value": "10.0.0.7",
            "mfip_count": 2,
            "lfip_value": "10.0.0.8",
            "lfip_count": 1,
        },
        **{"eps_max": 2, "eps_mean": 1.5, "eps_min": 1, "bytes_count": 367},
    }


@pytest.mark.parametrize(
    "chosen", [names for size in (1, 2, 3) for names in combinations(OPERATIONS, size)]
)
def test_metric_subset_returns_same_values_in_canonical_order(three, chosen):
    expected = [
        item
        for item in analyze(three).first().asDict().items()
        if item[0].startswith(chosen)
    ]
    assert (
        list(analyze(three, [*reversed(chosen), chosen[0]]).first().asDict().items())
        == expected
    )


@pytest.mark.parametrize("names", [[], ["MFIP"], ["eps", "median"], [None]])
def test_rejects_empty_or_unknown_operations(names):
    with pytest.raises(ValueError, match="choose from"):
        validate_operations(names)


def test_ties_resolve_to_lexicographically_smallest_ip(spark):
    tied_df = records(
        spark,
        [(address, 1.0, 0, 0) for address in ("9.0.0.1", "10.0.0.2", "10.0.0.10")],
    )
    assert_rows_equal(
        analyze(tied_df, ["mfip", "lfip"]), [("10.0.0.10", 1, "10.0.0.10", 1)]
    )


def test_eps_truncates_timestamps_toward_zero_and_computes_exact_mean(spark):
    df = records(spark, [("a", ts, 0, 0) for ts in (-0.9, 0.9, 1.999, 1e15)])
    assert_rows_equal(analyze(df, ["eps"]), [(2, 4 / 3, 1)])


def test_bytes_total_avoids_int32_overflow_and_skips_rows_with_null_header_size(spark):
    df = records(
        spark,
        [("a", 1.0, 2**31 - 1, 2**31 - 1), ("a", 1.0, None, 50), ("a", 1.0, 0, -1)],
    )
    assert_rows_equal(analyze(df, ["mfip", "bytes"]), [("a", 3, 2**32 - 3)])


def test_records_with_invalid_timestamps_are_excluded_from_all_metrics(spark):
    invalid_ts_df = records(
        spark, [("a", ts, 1, 1) for ts in (math.nan, math.inf, -math.inf, 2.0**63)]
    )
    assert_rows_equal(analyze(invalid_ts_df), [(None, None, None, None, 0, 0.0, 0, 0)])


def test_invalid_numeric_field_excludes_line_from_unrelated_metrics(spark):
    lines_df = spark.createDataFrame(
        [(line(1, "b"),), *[(line(1, "a", header_size="x"),)] * 2], "line string"
    )
    assert_rows_equal(analyze(parse_lines(lines_df), ["mfip"]), [("b", 1)])


def test_merged_partial_counts_match_full_aggregation(three):
    partial_counts_df = aggregate_counts(three.filter("header_size > 10")).union(
        aggregate_counts(three.filter("header_size <= 10"))
    )
    assert_rows_equal(
        compute_metrics(merge_counts(partial_counts_df)), analyze(three).collect()
    )


def test_metrics_by_group(three):
    grouped_df = analyze(
        three.selectExpr("*", "ts < 6 AS early"), ["lfip", "bytes"], by=["early"]
    )
    assert_rows_equal(
        grouped_df, [(True, "10.0.0.7", 2, 360), (False, "10.0.0.8", 1, 7)]
    )

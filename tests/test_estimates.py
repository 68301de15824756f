"""Test that estimates stay within their error bounds, including on inputs large enough to saturate the sketches."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, floor, lit, pmod, xxhash64

from tests.support import assert_rows_equal, sql_rows
from tollbook.functions import aggregates
from tollbook.plans.estimates import heavy_hitters
from tollbook.plans.estimates.distincts import (
    DailyClientSketches,
    approx_daily_distincts,
    approx_rolling_clients,
    estimate_distincts,
)
from tollbook.plans.estimates.quantiles import (
    approx_size_quantiles,
    estimate_size_percentiles,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def distinct(rows, column, ignored=()):
    return len({row[column] for row in rows} - {None, *ignored})


def test_daily_distincts(spark, data_dir):
    records = sql_rows(data_dir, "dated_entries")
    groups = group_rows(records, "log_day") | ({(None,): records} if records else {})
    expected = {
        day: (
            len(rows),
            approx_count(distinct(rows, "client_ip")),
            approx_count(distinct(rows, "user_name", ["-"])),
            approx_count(distinct(rows, "url", ["-"])),
        )
        for (day,), rows in groups.items()
    }
    assert {
        row[0]: row[1:] for row in approx_daily_distincts(spark, data_dir).collect()
    } == expected


def test_saturated_sketches_are_accurate_and_invariant_to_order_and_duplicates(spark):
    records_df = spark.range(120_000).selectExpr(
        "double(id) AS ts",
        "string(id % 50000) AS client_ip",
        "'-' AS user_name",
        "string(id) AS url",
    )
    estimates_df = estimate_distincts(records_df).drop("requests")
    assert estimates_df.filter("log_day IS NULL").first()[1:] == (
        approx_count(50_000),
        0,
        approx_count(120_000),
    )
    assert_rows_equal(
        estimate_distincts(records_df.union(records_df).repartition(5)).drop(
            "requests"
        ),
        estimates_df.collect(),
    )


def test_rolling_clients_are_computed_from_stored_sketches(spark, data_dir, tmp_path):
    records = sql_rows(data_dir, "dated_entries")

    def get_window_rows(days, end_day):
        return [
            row
            for row in records
            if dt.timedelta(0) <= end_day - row["log_day"] < dt.timedelta(days)
        ]

    expected = {
        day: (
            len(get_window_rows(7, day)),
            approx_count(distinct(get_window_rows(7, day), "client_ip")),
            approx_count(distinct(get_window_rows(28, day), "client_ip")),
        )
        for (day,) in group_rows(records, "log_day")
    }
    result_df = approx_rolling_clients(spark, data_dir, tmp_path)
    assert {row[0]: row[1:] for row in result_df.collect()} == expected
    assert_rows_equal(
        DailyClientSketches(spark, str(tmp_path)).rolling_clients(), result_df.collect()
    )


def assert_heavy_hitters(result_df, records):
    total = len(records)
    counts = Counter(
        (field, row[field]) for row in records for field in ("client_ip", "url")
    )
    estimates = {
        (field, value): estimate for field, value, estimate in result_df.collect()
    }
    assert {key for key, count in counts.items() if count >= total / 1000} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            counts[key] >= total / 2000 and abs(estimate - counts[key]) <= total / 2000
        )


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(
        heavy_hitters.approx_heavy_hitters(spark, data_dir),
        sql_rows(data_dir, "parse_log"),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "_TASKS_PER_GROUP", 2)
    skewed_key = floor(F.pow(lit(10**9), pmod(xxhash64("id"), lit(10**6)) / 10**6))
    records_df = spark.range(0, 300_000, 1, 4).select(
        concat(lit("é"), skewed_key).alias("client_ip"),
        expr("if(id < 300, 'early', string(id))").alias("url"),
    )
    assert_heavy_hitters(
        heavy_hitters.find_heavy_hitters(records_df, records_df.columns),
        records_df.toArrow().to_pylist(),
    )


def assert_percentiles(result_df, records):
    groups = group_rows(records, "log_day", "media_type")
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for day, media_type, count, *estimates, max_size in rows:
        sizes = sorted(row["response_size"] for row in groups[day, media_type])
        assert (count, max_size) == (len(sizes), sizes[-1])
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 95, 99), estimates):
            min_rank = math.floor((percentile - 0.5) * count / 100)
            max_rank = math.ceil((percentile + 0.5) * count / 100) + 1
            assert (
                sizes[max(min_rank, 1) - 1]
                <= estimate
                <= sizes[min(max_rank, count) - 1]
            )


def test_size_quantiles(spark, data_dir):
    assert_percentiles(
        approx_size_quantiles(spark, data_dir), sql_rows(data_dir, "dated_entries")
    )


def test_size_quantiles_for_large_group(spark):
    records_df = spark.range(100_000).selectExpr(
        "0d AS ts", "'a/b' AS response_type", "xxhash64(id) % 1000000 AS response_size"
    )
    reference_df = records_df.selectExpr(
        "date '1970-01-01' AS log_day", "response_type AS media_type", "response_size"
    )
    assert_percentiles(
        estimate_size_percentiles(records_df), reference_df.toArrow().to_pylist()
    )

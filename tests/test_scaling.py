"""Check that query plans are efficient and hot keys are distributed across tasks. The skewed data is synthetic."""

import json
import random
import re
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    MONDAY,
    add_rows,
    assert_rows_equal,
    make_entry,
    line,
    explain_plan,
)
from tollbook.plans.clients.rankings import top_clients_per_day
from tollbook.plans.content.responses import traffic_breakdown
from tollbook.plans.quality.repeats import deduplicated_report
from tollbook.plans.reports.periods import daily_report
from tollbook.plans.reports.totals import analyze_log_lines, most_frequent_ip
from tollbook.plans.security.beacons import periodic_clients

PART_ROWS = 20_000
SKEW_TEST_JOBS = [
    "cache_saving_candidates",
    "client_peak_rate",
    "client_sessions",
    "deduplicated_report",
    "delivery_lag_report",
    "denied_request_runs",
    "host_report",
    "host_transitions",
    "periodic_clients",
    "proxy_logging_gaps",
    "stream_login_retries",
    "stream_parse_to_table",
    "stream_rate_alerts",
    "traffic_breakdown",
    "user_daily_usage",
]
# These jobs join tables that can grow too large to broadcast, so they must handle skew without broadcasting them.
NO_BROADCAST_JOBS = [
    "malware_contact_distance",
    "oversized_responses",
    "shared_accounts",
    "traffic_bursts",
]
INCREMENTAL_JOBS = {
    "client_registry_upsert": "log_lines",
    "incremental_report": "log_files",
    "stream_client_totals": "log_lines",
    "stream_hourly_report": "log_entries",
    "stream_login_retries": "log_entries",
    "stream_rate_alerts": "log_lines",
}


def test_four_metrics_use_one_scan_and_one_split_per_line(spark, realistic):
    plan = explain_plan(analyze_log_lines(spark, realistic))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<line:string>"]
    assert plan.count("split(") == 1
    assert plan.count("hashpartitioning") == 1


def test_daily_report_uses_predicate_pushdown_and_column_pruning(spark, realistic):
    plan = explain_plan(daily_report(spark, realistic))
    assert "GreaterThanOrEqual(ts,0.0)" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "ts:double,header_size:bigint,client_ip:string,response_size:bigint"
    ]


def test_top_n_is_applied_per_partition_before_merging(spark, realistic):
    assert "TakeOrderedAndProject" in explain_plan(most_frequent_ip(spark, realistic))
    assert "row_number(), 10, Partial" in explain_plan(
        top_clients_per_day(spark, realistic)
    )


def shuffled_columns(df):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df))


def test_line_digests_are_shuffled_once(spark, realistic):
    assert (
        sum(
            "digest" in columns
            for columns in shuffled_columns(deduplicated_report(spark, realistic))
        )
        == 1
    )


def test_periodic_clients_shuffles_once_without_skew(spark, realistic):
    assert len(shuffled_columns(periodic_clients(spark, realistic))) == 1


def test_periodic_clients_deduplicates_same_second_requests_before_sorting(
    spark, tmp_path
):
    entries = [
        make_entry(10 * n + resource / 10, url=f"http://a.test/{resource}")
        for n in range(11)
        for resource in range(5)
    ]
    result = periodic_clients(spark, add_rows(tmp_path, log_entries=entries))
    assert "HashAggregate" in explain_plan(result)
    assert len(shuffled_columns(result)) == 2
    assert_rows_equal(result, [("10.0.0.1", "a.test", 10, 10, 10)])


def test_clients_are_not_reshuffled_per_subtotal(spark, realistic):
    shuffles = shuffled_columns(traffic_breakdown(spark, realistic))
    client_shuffles = [columns for columns in shuffles if "client_ip" in columns]
    assert len(client_shuffles) == 2
    assert not any("spark_grouping_id" in columns for columns in client_shuffles)


def flood(data_dir):
    """Write a skewed dataset with four equal parts.

    The parts are evenly distributed requests, requests from one gateway over several weeks,
    a one-second burst from that gateway, and duplicates of a single record.
    """
    rng = random.Random(11)

    def make_gateway_entry(ts):
        return make_entry(
            ts,
            "172.16.0.9",
            user_name="service",
            response_code=rng.choice(["200"] * 30 + ["407"]),
        )

    timestamps = [MONDAY + rng.uniform(0, 28 * 86_400) for _ in range(PART_ROWS)]
    records = [
        make_entry(ts, f"10.0.0.{n % 200}", url=f"http://h{n % 301}.test/")
        for n, ts in enumerate(timestamps)
    ]
    records += [
        *map(make_gateway_entry, timestamps),
        *(make_gateway_entry(MONDAY + n / PART_ROWS) for n in range(PART_ROWS)),
    ]
    lines = to_log_lines(records)
    return add_rows(
        data_dir,
        log_entries=records + records[-1:] * PART_ROWS,
        log_lines=lines + lines[-1:] * PART_ROWS,
    )


def to_log_lines(records, first_id=0):
    return [
        {
            "line_id": n,
            "proxy": "edge-1",
            "received_at": int(record["ts"] * 10**6),
            "line": line(**record),
        }
        for n, record in enumerate(records, first_id)
    ]


def to_input_table(table_name, records, first_id=0):
    text = "\n".join(line(**record) for record in records)
    file_row = {
        "file_path": f"{first_id}.log",
        "delivered_at": first_id,
        "file_bytes": text,
    }
    return {
        table_name: {
            "log_entries": records,
            "log_lines": to_log_lines(records, first_id),
            "log_files": [file_row],
        }[table_name]
    }


@pytest.fixture(scope="module")
def measured(tmp_path_factory):
    # Disable AQE partition coalescing, which would hide the row distribution.
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    skewed_dir = flood(tmp_path_factory.mktemp("flood"))
    runs = {name: (name, [skewed_dir], no_coalesce_conf, {}) for name in SKEW_TEST_JOBS}

    hot_key_entries = [
        make_entry(MONDAY + n, f"victim-{n}", url="http://bad.test/")
        for n in range(PART_ROWS)
    ]
    hot_key_entries += [
        make_entry(MONDAY + 60 * minute, f"desk-{n}", user_name="team")
        for minute in range(120)
        for n in range(40)
    ]
    rule = {"rule_id": 1, "domain_name": "bad.test", "category": "malware"}
    join_skew_dir = add_rows(
        flood(tmp_path_factory.mktemp("crowd")),
        log_entries=hot_key_entries,
        domain_rules=[rule],
    )
    no_broadcast_conf = {
        **no_coalesce_conf,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    runs |= {
        name: (name, [join_skew_dir], no_broadcast_conf, {})
        for name in NO_BROADCAST_JOBS
    }

    duplicates_dir = add_rows(
        tmp_path_factory.mktemp("replayed"),
        log_lines=to_log_lines([make_entry(MONDAY)] * PART_ROWS),
    )
    runs["replayed text"] = (
        "deduplicated_report",
        [duplicates_dir],
        {"spark.sql.shuffle.partitions": "32"},
        {},
    )

    history = [
        make_entry(MONDAY + 30 * n, f"client-{n}", response_code="407")
        for n in range(PART_ROWS)
    ]
    for name, table in INCREMENTAL_JOBS.items():
        job_dirs = [
            add_rows(tmp_path_factory.mktemp(name), **to_input_table(table, history)),
            str(tmp_path_factory.mktemp("state")),
        ]
        incremental_conf = {"spark.sql.shuffle.partitions": "4"}
        runs[f"{name} history"] = (name, job_dirs, incremental_conf, {})
        runs[f"{name} batch"] = (
            name,
            job_dirs,
            incremental_conf,
            to_input_table(table, history[:: PART_ROWS // 4], first_id=PART_ROWS),
        )

    command = [
        sys.executable,
        "-m",
        "tests.task_loads",
        tmp_path_factory.mktemp("events"),
        json.dumps(runs),
    ]
    return json.loads(
        subprocess.check_output(
            command, cwd=Path(__file__).parent.parent, timeout=900
        ).splitlines()[-1]
    )


@pytest.mark.parametrize("name", SKEW_TEST_JOBS + NO_BROADCAST_JOBS)
def test_largest_task_gets_less_than_half_of_hot_key_rows(measured, name):
    assert 0 < measured[name]["largest_task"] < PART_ROWS / 2


def test_duplicate_lines_stay_distributed_with_partition_coalescing(measured):
    assert 0 < measured["replayed text"]["largest_task"] < PART_ROWS / 2


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_small_late_batch_does_not_reprocess_full_history(measured, name):
    assert measured[f"{name} history"]["moved"] > PART_ROWS
    assert 0 < measured[f"{name} batch"]["moved"] < PART_ROWS / 10

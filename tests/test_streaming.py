"""Check that streaming jobs match batch results regardless of arrival order, batch boundaries and failures.

The user names and malformed lines are synthetic.
"""

import gzip
import json
import os
import random
import time

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    MONDAY,
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    utc_datetime,
    make_entry,
    interrupt_after_each_write,
    interrupted_after,
    line,
    read_table_rows,
    write_files,
)
from tollbook.cli import main
from tollbook.session import SHUFFLE_PARTITIONS, temporary_settings
from tollbook.sources import tables
from tollbook.sources.layered import LayeredTable
from tollbook.sources.storage import StoragePath
from tollbook.sources.workspace import get_shared_root
from tollbook.streaming.alerts import stream_blocked_requests, stream_rate_alerts
from tollbook.streaming.batches import TASK_BYTES, batch_writer, process_available_data
from tollbook.streaming.folder import (
    folder_report_writer,
    report_on_folder,
    watch_folder,
)
from tollbook.streaming.health import stream_proxy_health
from tollbook.streaming.ingest import stream_parse_to_table
from tollbook.streaming.sign_ins import stream_login_retries, stream_user_sessions
from tollbook.streaming.silence import stream_silent_proxy_alerts
from tollbook.streaming.totals import (
    stream_client_totals,
    stream_events_per_second,
    stream_hourly_report,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_parse_to_table, "log_lines"),
        (stream_events_per_second, "log_lines"),
        (stream_client_totals, "log_lines"),
        (stream_rate_alerts, "log_lines"),
        (stream_blocked_requests, "log_lines"),
        (stream_proxy_health, "log_lines"),
        (stream_silent_proxy_alerts, "log_lines"),
        (stream_hourly_report, "log_entries"),
        (stream_user_sessions, "log_entries"),
        (stream_login_retries, "log_entries"),
    ],
)
def test_out_of_order_batches_recover_from_failure_after_each_write(
    spark, awkward, tmp_path, job, table
):
    rows = read_table_rows(awkward, table)
    random.Random(5).shuffle(rows)
    input_dir = add_rows(
        tmp_path / "feed", domain_rules=read_table_rows(awkward, "domain_rules")
    )
    state_dir = tmp_path / "state"

    job(spark, add_rows(input_dir, **{table: rows[0::3]}), state_dir)
    for part in (1, 2):
        add_rows(input_dir, **{table: rows[part::3]})
        assert interrupt_after_each_write(lambda: job(spark, input_dir, state_dir)) > 0
        assert_matches_sql(job(spark, input_dir, state_dir), input_dir, job.__name__)


@pytest.mark.parametrize(
    "job", [stream_rate_alerts, stream_proxy_health, stream_silent_proxy_alerts]
)
def test_backlog_split_by_proxy_matches_single_batch_and_cleans_up(
    spark, realistic, tmp_path, monkeypatch, job
):
    rows = sorted(
        read_table_rows(realistic, "log_lines"), key=lambda row: row["proxy"] or ""
    )
    for part in range(3):
        input_dir = add_rows(
            tmp_path / "feed",
            log_lines=rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3],
        )
        os.utime(
            f"{input_dir}/log_lines.parquet/part-{part}.parquet",
            (MONDAY + part, MONDAY + part),
        )
    intermediate_dir = StoragePath(
        spark, f"{get_shared_root(spark)}/tollbook/intermediate"
    )
    single_batch_rows = job(spark, input_dir).collect()
    children_before = intermediate_dir.child_names()

    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    assert_rows_equal(job(spark, input_dir, tmp_path / "state"), single_batch_rows)
    assert (
        single_batch_rows
        and (tmp_path / "state" / "checkpoint" / "commits" / "2").exists()
    )
    assert intermediate_dir.child_names() == children_before


def test_state_store_defaults_to_one_partition_per_core(spark, awkward, tmp_path):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        stream_client_totals(spark, awkward, tmp_path)
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_rows_per_write_task_stay_bounded_as_backlog_grows(spark, tmp_path):
    def measure_max_task_rows(num_files):
        for part in range(num_files):
            line_ids = range(400 * part, 400 * (part + 1))
            rows = [
                {
                    "line_id": n,
                    "received_at": utc_datetime(MONDAY),
                    "line": line(MONDAY + n),
                }
                for n in (0, *line_ids)
            ]
            input_dir = add_rows(tmp_path / f"feed-{num_files}", log_lines=rows)
        state_dir = tmp_path / f"state-{num_files}"
        assert_rows_equal(
            stream_parse_to_table(spark, input_dir, state_dir),
            [(None, "loaded", 400 * num_files, 101 * 400 * num_files)],
        )
        return max(
            pq.read_metadata(file).num_rows
            for file in state_dir.glob("lines/**/*.parquet")
        )

    # Force one task per file and disable AQE partition coalescing, which would hide the row distribution.
    settings = {
        "spark.sql.files.openCostInBytes": "1g",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        assert measure_max_task_rows(24) < 1.5 * measure_max_task_rows(4)


def test_partition_size_defaults_are_temporary_and_respect_session_config(
    spark, awkward, tmp_path
):
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    observed_sizes = set()

    def get_partition_sizes(session):
        return tuple(session.conf.get(key, None) for key in conf_keys)

    def record_sizes(batch_df, batch_id):
        observed_sizes.update(
            [get_partition_sizes(spark), get_partition_sizes(batch_df.sparkSession)]
        )

    with temporary_settings(spark, {conf_keys[1]: "5m"}):
        process_available_data(
            spark,
            batch_writer(
                tables.stream_table(spark, awkward, "log_lines"),
                str(tmp_path),
                record_sizes,
            ),
        )
        assert get_partition_sizes(spark) == (None, "5m")
    assert observed_sizes == {(str(TASK_BYTES), "5m")}


def test_late_record_merges_two_sessions_without_stale_rows(spark, tmp_path):
    def run_batch(*offsets):
        input_dir = add_rows(
            tmp_path / "feed",
            log_entries=[
                make_entry(MONDAY + offset, user_name="ann") for offset in offsets
            ],
        )
        return stream_user_sessions(spark, input_dir, tmp_path / "state")

    assert run_batch(-1800, 1800).count() == 2
    assert_rows_equal(run_batch(0), [("ann", MONDAY - 1800, MONDAY + 1800, 3, 303)])
    assert spark.read.parquet(str(tmp_path / "state" / "sessions")).count() == 1


def test_outlier_timestamp_does_not_rewrite_other_session_partitions(spark, tmp_path):
    def run_batch(*timestamps):
        input_dir = add_rows(
            tmp_path / "feed",
            log_entries=[make_entry(ts, user_name="ann") for ts in timestamps],
        )
        num_sessions = stream_user_sessions(
            spark, input_dir, tmp_path / "state"
        ).count()
        return num_sessions, list(
            (tmp_path / "state" / "sessions" / "end_day=2024-02-05").iterdir()
        )

    _, files_before = run_batch(MONDAY)
    assert run_batch(7, MONDAY + 5 * 86_400) == (3, files_before)


def test_auth_challenge_is_unmatched_until_next_day_retry_arrives(spark, tmp_path):
    def run_batch(offset, **overrides):
        input_dir = add_rows(
            tmp_path / "feed", log_entries=[make_entry(MONDAY + offset, **overrides)]
        )
        return stream_login_retries(spark, input_dir, tmp_path / "state").select(
            "retry_ts", "user_name"
        )

    assert_rows_equal(run_batch(-0.5, response_code="TCP_DENIED/407"), [(None, None)])
    assert_rows_equal(run_batch(9.5, user_name="ann"), [(MONDAY + 9.5, "ann")])
    assert_rows_equal(run_batch(-0.5, user_name="bo"), [(MONDAY - 0.5, "bo")])


def test_rate_alert_fires_at_sixty_lines_and_ignores_duplicates(spark, tmp_path):
    def run_batch(line_ids):
        rows = [
            {
                "line_id": n,
                "received_at": utc_datetime(MONDAY),
                "line": line(MONDAY - 30 + n),
            }
            for n in line_ids
        ]
        return stream_rate_alerts(
            spark, add_rows(tmp_path / "feed", log_lines=rows), tmp_path / "state"
        )

    assert run_batch(range(59)).isEmpty()
    assert run_batch([3, 58]).isEmpty()
    assert_rows_equal(run_batch([59]), [("10.0.0.1", MONDAY - 30, 60, 6060)])


def test_state_is_committed_when_replayed_batch_is_already_written(spark, tmp_path):
    def run_batch(*timestamps):
        rows = [
            {"line_id": 0, "received_at": utc_datetime(MONDAY), "line": line(ts)}
            for ts in timestamps
        ]
        return stream_client_totals(
            spark, add_rows(tmp_path / "feed", log_lines=rows), tmp_path / "state"
        )

    with interrupted_after(LayeredTable, "add"):
        run_batch(5, 9)
    assert_rows_equal(run_batch(7), [("10.0.0.1", 3, 303, 9, "http://a.test/")])


def test_hourly_proxy_health_is_updated_by_arbitrarily_late_data(spark, tmp_path):
    def run_batch(arrival_offset, raw_line):
        rows = [
            {
                "line_id": 0,
                "proxy": None,
                "received_at": utc_datetime(MONDAY + arrival_offset),
                "line": raw_line,
            }
        ]
        return stream_proxy_health(
            spark, add_rows(tmp_path / "feed", log_lines=rows), tmp_path / "state"
        )

    first_hour = ("-", MONDAY, 2, 1, 1, 0, 1)
    run_batch(61, line(MONDAY, response_code="TCP_MISS/503"))
    assert_rows_equal(run_batch(0, "cut off"), [first_hour])
    assert_rows_equal(
        run_batch(360_000, line(MONDAY + 360_061)),
        [first_hour, ("-", MONDAY + 360_000, 1, 0, 0, 1, 0)],
    )
    assert_rows_equal(
        run_batch(5, line(MONDAY)).filter(f"hour_start = {MONDAY}"),
        [("-", MONDAY, 3, 1, 1, 0, 1)],
    )


def test_new_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    rows = [{"line_id": 0, "received_at": utc_datetime(MONDAY), "line": line(MONDAY)}]
    input_dir = add_rows(tmp_path / "feed", log_lines=rows)
    stream_events_per_second(spark, input_dir, tmp_path / "state")
    os.utime(
        f"{add_rows(input_dir, log_lines=rows)}/log_lines.parquet/part-1.parquet",
        (MONDAY, MONDAY),
    )
    assert_rows_equal(
        stream_events_per_second(spark, input_dir, tmp_path / "state"),
        [(MONDAY, 2, 202)],
    )


def test_folder_watcher_recovers_after_interruption(spark, awkward, tmp_path):
    contents = [
        (row["file_path"], row["file_bytes"])
        for row in read_table_rows(awkward, "log_files")
    ]
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    assert_rows_equal(
        report_on_folder(spark, input_dir, state_dir),
        [brute_force.compute_report_metrics([])],
    )
    write_files(input_dir, dict(contents[:3]))
    with interrupted_after(LayeredTable, "add"):
        report_on_folder(spark, input_dir, state_dir)
    write_files(input_dir, dict(contents[3:]))
    assert main(["watch", str(input_dir), "--state", state_dir]) == 0
    expected = brute_force.compute_report_metrics(
        sum(brute_force.read_lines_by_file(awkward).values(), [])
    )
    assert_rows_equal(report_on_folder(spark, input_dir, state_dir), [expected])


def test_folder_watcher_overwrites_report_as_files_arrive(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    log_files = write_files(
        tmp_path,
        {"1.log": line(1).encode(), ".2.log.gz": gzip.compress(line(2).encode())},
    )
    report_path = tmp_path / "state" / "report.json"
    query = folder_report_writer(
        watch_folder(spark, input_dir), str(tmp_path / "state")
    ).start()
    try:
        for count, file in enumerate(log_files, 1):
            (input_dir / file.name).hardlink_to(file)
            deadline = time.monotonic() + 120
            while not (
                report_path.exists()
                and json.loads(report_path.read_text())["result"]["MFIP"].get("count")
                == count
            ):
                assert time.monotonic() < deadline and not query.awaitTermination(1)
    finally:
        query.stop()


def test_silent_proxy_alert_opens_on_timeout_and_clears_on_resume(spark, tmp_path):
    def run_batch(*heartbeats):
        rows = [
            {
                "line_id": 0,
                "proxy": proxy,
                "received_at": utc_datetime(second),
                "line": "",
            }
            for proxy, second in heartbeats
        ]
        return stream_silent_proxy_alerts(
            spark, add_rows(tmp_path / "feed", log_lines=rows), tmp_path / "state"
        )

    assert run_batch(
        ("quiet", 1000), ("busy", 1000), ("busy", 1600), (None, 0)
    ).isEmpty()
    assert_rows_equal(
        run_batch(("busy", 2200)), [("quiet", 1000, 1600, None, None, "open")]
    )
    assert_rows_equal(
        run_batch(("quiet", 2500), ("busy", 2500)),
        [("quiet", 1000, 1600, 2500, 1500, "cleared")],
    )
    assert_rows_equal(
        run_batch(("quiet", 1600)), [("quiet", 1600, 2200, 2500, 900, "cleared")]
    )
    assert run_batch(("quiet", 2000)).isEmpty()


def test_silent_proxy_alerts_match_arrival_time_gaps(spark, data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "log_lines")
        if row["proxy"] is not None
    ]
    heartbeats = sorted(
        {(row["proxy"], int(row["received_at"].timestamp())) for row in rows}
    )
    watermark = max((second for _, second in heartbeats), default=0) - 60
    expected = []
    for (proxy, last_seen), (next_proxy, resumed_at) in zip(
        heartbeats, [*heartbeats[1:], (None, None)]
    ):
        if last_seen + 600 < watermark and next_proxy != proxy:
            expected.append((proxy, last_seen, last_seen + 600, None, None, "open"))
        elif last_seen + 600 < watermark and resumed_at - last_seen > 600:
            expected.append(
                (
                    proxy,
                    last_seen,
                    last_seen + 600,
                    resumed_at,
                    resumed_at - last_seen,
                    "cleared",
                )
            )
    assert_rows_equal(stream_silent_proxy_alerts(spark, data_dir), expected)

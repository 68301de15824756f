"""Boundary cases for each job, with expected results calculated by hand.

The users and malformed lines are synthetic. A default ``make_entry`` record counts as 101 bytes.
"""

import datetime as dt
from itertools import combinations, product

import pytest

from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    utc_datetime,
    make_entry,
    line,
)
from tollbook.catalog import jobs
from tollbook.functions.clock import DAY, HOUR, WEEK

JOBS = jobs()
IP = "10.0.0.1"


def day(offset):
    return dt.date(1970, 1, 1) + dt.timedelta(offset)


def feed(*lines):
    return [make_line_row(line_id, text) for line_id, text in enumerate(lines)]


def make_line_row(line_id, text, received_at=0, proxy="p"):
    return {
        "line_id": line_id,
        "proxy": proxy,
        "received_at": utc_datetime(received_at),
        "line": text,
    }


def make_host_entry(ts, host, client_ip=IP, **overrides):
    return make_entry(ts, client_ip, url=f"http://{host}/", **overrides)


def make_rules(*rows):
    return [
        dict(zip(["rule_id", "domain_name", "category", "blocked"], (n, *row)))
        for n, row in enumerate(rows, 1)
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda name, **tables: JOBS[name](
        spark, add_rows(tmp_path_factory.mktemp("case"), **tables)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("ip_counts", [("b", 2), ("B", 2), ("9.0.0.1", 1), ("10.0.0.2", 1)]),
        ("most_frequent_ip", [("B", 2)]),
        ("least_frequent_ip", [("10.0.0.2", 1)]),
        ("events_per_second", [(0, 3), (-1, 1), (1, 1), (10**12, 1)]),
        ("eps_summary", [(3, 1.5, 1)]),
        ("total_bytes", [(606,)]),
        (
            "reject_counts",
            [
                ("too_few_fields", 2, 0.2),
                ("bad_timestamp", 1, 0.1),
                ("bad_response_size", 1, 0.1),
            ],
        ),
        ("client_frequency_spectrum", [(1, 2, "10.0.0.2", 2), (2, 2, "B", 4)]),
    ],
)
def test_metrics_break_ties_lexicographically_and_exclude_malformed_lines(
    run, name, expected
):
    valid = [
        line(-0.5, "b"),
        line(0.9, "b"),
        line(0, "B"),
        line(-1, "B"),
        line(1.999, "9.0.0.1"),
        line(1e12, "10.0.0.2"),
    ]
    malformed = [
        "",
        "1 1 b",
        line("nan", "b", header_size="-"),
        line(0, "0.0.0.0", response_size="7.0"),
    ]
    assert_rows_equal(run(name, log_lines=feed(*valid, *malformed)), expected)


@pytest.mark.parametrize(
    "name", ["ip_counts", "most_frequent_ip", "least_frequent_ip", "events_per_second"]
)
def test_result_is_empty_without_valid_records(run, name):
    assert run(name, log_lines=feed("cut off")).isEmpty()


def test_reject_counts_is_empty_for_valid_lines(run):
    assert run("reject_counts", log_lines=feed(line(0))).isEmpty()


def test_deduplicates_resent_and_replayed_lines(run):
    rows = [make_line_row(1, line(0), proxy=None)] * 2 + [
        make_line_row(2, line(0), proxy=None),
        make_line_row(3, line(0)),
    ]
    counts_df = run("deduplicated_report", log_lines=rows).select("basis", "requests")
    assert_rows_equal(counts_df, [("all", 4), ("line_id", 3), ("text", 2)])
    stored_df = run("stream_parse_to_table", log_lines=[*rows, make_line_row(4, "")])
    assert_rows_equal(
        stored_df,
        [
            (None, "loaded", 2, 202),
            ("p", "loaded", 1, 101),
            ("p", "too_few_fields", 1, None),
        ],
    )


@pytest.mark.parametrize("replays", [5, 5000])
def test_deduplication_edge_cases_with_and_without_skew(run, replays):
    replayed_line = line(7, "a")
    rows = [
        make_line_row(line_id, replayed_line)
        for line_id in [*range(replays), 0, None, None]
    ]
    rows += [
        make_line_row(0, replayed_line, proxy=None),
        make_line_row(0, replayed_line, proxy=""),
        make_line_row(0, replayed_line + " "),
    ]
    rows += [
        make_line_row(line_id, line(8, "b"), proxy=None) for line_id in (None, 1, 1, 2)
    ]
    rows += [
        make_line_row(1, None),
        make_line_row(2, ""),
        make_line_row(3, "7.0 cut off"),
    ]
    counts = {"all": (replays + 6, 4), "line_id": (replays + 3, 2), "text": (4, 1)}
    assert_rows_equal(
        run("deduplicated_report", log_lines=rows),
        [
            (basis, a + b, "a", a, "b", b, a, (a + b) / 2, b, 101 * (a + b))
            for basis, (a, b) in counts.items()
        ],
    )


def test_field_profile_counts_nulls_and_dashes_separately(run):
    records = [
        make_entry(0, user_name=name, url=None)
        for name in (None, "-", "-", "ann", "Ann", "bo", "bo")
    ]
    profile_df = run("field_profile", log_entries=records).filter(
        "field_name IN ('user_name', 'url')"
    )
    assert_rows_equal(
        profile_df,
        [
            ("user_name", 1, 2, 3, "bo", 2, "Ann", 1),
            ("url", 7, 0, 0, None, None, None, None),
        ],
    )


def test_daily_and_trailing_week_window_boundaries(run):
    records = [
        make_entry(-0.1),
        make_entry(0, "b"),
        make_entry(DAY - 0.1, "a", header_size=None),
        make_entry(6 * DAY, "b"),
        make_entry(7 * DAY, "c"),
    ]
    first_row = (day(0), 2, 2, "a", 1, "a", 1, 1, 1.0, 1, 101)
    assert_rows_equal(
        run("daily_report", log_entries=records).filter("requests > 1"), [first_row]
    )
    later_rows = [
        (day(6), 3, 2, "b", 2, "a", 1, 1, 1.0, 1, 202),
        (day(7), 2, 2, "b", 1, "b", 1, 1, 1.0, 1, 202),
    ]
    assert_rows_equal(
        run("trailing_week_report", log_entries=records), [first_row, *later_rows]
    )


def test_fleet_peak_eps_aggregates_across_proxies(run):
    rows = [make_line_row(1, line(5)), make_line_row(2, line(5), proxy=None)]
    peaks_df = run("proxy_rollup_report", log_lines=rows).select(
        "grain", "proxy", "eps_max"
    )
    assert_rows_equal(
        peaks_df,
        [
            ("fleet", None, 2),
            *(
                (grain, proxy, 1)
                for grain in ("proxy", "proxy_day")
                for proxy in ("p", None)
            ),
        ],
    )


def test_network_report_matches_longest_prefix_then_lowest_network_id(run):
    cidrs = ["10.0.0.0/8", "10.1.0.9/16", "10.1.0.0/16", "11.0.0.0/33"]
    networks = [
        {"network_id": n, "cidr": cidr, "site": None} for n, cidr in enumerate(cidrs, 1)
    ]
    records = [
        make_entry(0, address)
        for address in ("10.1.255.255", "10.2.0.0", "11.0.0.0", "::ffff:10.1.0.1")
    ]
    report_df = run("network_report", log_entries=records, client_networks=networks)
    assert_rows_equal(
        report_df.select("network_id", "requests"), [(2, 1), (1, 1), (None, 2)]
    )


def test_eps_percentiles_are_not_interpolated(run):
    records = [make_entry(second) for second in range(1, 21) for _ in range(second)]
    assert_rows_equal(
        run("daily_eps_percentiles", log_entries=records),
        [(day(0), 20, DAY - 20, 10, 19, 20, 20, 210 / DAY)],
    )


def test_rolling_request_rate_window_boundaries(run):
    records = [make_entry(DAY - 1 + second) for second in (0, 59, 60, 299, 300)]
    rates_df = run("rolling_request_rate", log_entries=records).select(
        "requests_1m", "requests_5m"
    )
    assert_rows_equal(rates_df, [(1, 1), (2, 2), (2, 3), (1, 4), (2, 4)])
    assert_rows_equal(
        run("client_peak_rate", log_entries=records), [(IP, 5, 1, 2, DAY - 1)]
    )


def test_burst_requires_more_than_twice_the_mean_rate(run):
    requests_by_second = {DAY - 1: 5, DAY: 5, DAY + 1: 4, **dict.fromkeys(range(8), 1)}
    records = [
        make_entry(second, f"c{second % 2}")
        for second, count in requests_by_second.items()
        for _ in range(count)
    ]
    assert_rows_equal(
        run("traffic_bursts", log_entries=records), [(DAY - 1, DAY, 10, 5, "c0", 5)]
    )


def test_logging_gap_must_exceed_ten_minutes(run):
    rows = feed(line(0), line(600), line(1201)) + [
        make_line_row(ts, line(ts), proxy=None) for ts in (600, 601, 1201)
    ]
    assert_rows_equal(
        run("proxy_logging_gaps", log_lines=rows), [("p", 600, 1201, 601, 1)]
    )


def test_bandwidth_p95_excludes_fourteen_busiest_buckets(run):
    records = [
        make_entry(day_offset * DAY + bucket * 300, response_size=299)
        for day_offset in (0, 1)
        for bucket in range(14 + day_offset)
    ]
    assert_rows_equal(
        run("daily_bandwidth_p95", log_entries=records),
        [(day(0), 4200, 0, 8, 0), (day(1), 4500, 8, 8, DAY)],
    )


def test_delivery_lag_counts_lines_more_than_a_minute_out_of_order(run):
    rows = [
        make_line_row(n, line(ts), received_at)
        for n, (ts, received_at) in enumerate([(100, 90), (10, 90), (40, 91), (39, 91)])
    ]
    assert_rows_equal(
        run("delivery_lag_report", log_lines=rows), [("p", 4, -10, 51, 80, 80, 1)]
    )


def test_hourly_surge_is_flagged_only_above_threshold(run):
    records = [
        make_entry(day_offset * DAY)
        for day_offset, count in zip(range(4, 9), (1, 1, 1, 6, 7))
        for _ in range(count)
    ]
    anomalies_df = run("hourly_load_anomalies", log_entries=records).filter(
        "verdict <> 'normal'"
    )
    assert_rows_equal(anomalies_df, [(day(8), 0, 7, 1, 0, "surge")])


def test_top_clients_include_previous_day_count_from_outside_top_ten(run):
    records = [make_entry(0, client) for client in "abcdefghijk"] + [
        make_entry(DAY, "k")
    ]
    expected = [
        (day(0), rank, client, 1, 1 / 11, 0)
        for rank, client in enumerate("abcdefghij", 1)
    ]
    assert_rows_equal(
        run("top_clients_per_day", log_entries=records),
        [*expected, (day(1), 1, "k", 1, 1.0, 1)],
    )


def test_cumulative_share_is_null_when_total_is_zero(run):
    ranking_df = run(
        "client_bandwidth_ranking",
        log_entries=[
            make_entry(0, "b"),
            make_entry(0, "a"),
            make_entry(0, "c", response_size=-203),
        ],
    )
    assert_rows_equal(
        ranking_df,
        [
            ("a", 1, 101, 1, 101, None),
            ("b", 1, 101, 2, 202, None),
            ("c", 1, -202, 3, 0, None),
        ],
    )


def test_turnover_counts_new_retained_returning_and_churned_clients(run):
    records = [
        make_entry(day_offset * DAY, client)
        for day_offset, clients in enumerate(["ab", "a", "bc", "", "c"])
        for client in clients
    ]
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(1), 1, 0, 1, 0, 1),
        (day(2), 2, 1, 0, 1, 1),
        (day(4), 1, 0, 0, 1, 0),
    ]
    assert_rows_equal(run("client_daily_turnover", log_entries=records), expected)


def test_thirty_minute_timeout_is_inclusive_for_sessions_attribution_and_concurrency(
    run,
):
    records = [
        make_entry(0, user_name="bo"),
        make_entry(0.5, user_name="ann"),
        make_entry(1800.9, url=None),
        make_entry(3601),
    ]
    assert_rows_equal(
        run("client_sessions", log_entries=records),
        [(IP, 0, 1800, 3, 303, 1), (IP, 3601, 3601, 1, 101, 1)],
    )
    expected_usage = [
        ("ann", day(0), 2, 1, 202),
        ("bo", day(0), 1, 0, 101),
        ("-", day(0), 1, 0, 101),
    ]
    assert_rows_equal(run("user_daily_usage", log_entries=records), expected_usage)
    assert_rows_equal(
        run("daily_peak_concurrency", log_entries=[*records, make_entry(3600, "b")]),
        [(day(0), 3, 2, 3600)],
    )


def test_denied_run_requires_five_consecutive_denials(run):
    def make_denied_run(start, denials, delay):
        return [make_entry(start, response_code="TCP_DENIED/403")] * denials + [
            make_entry(start + delay, response_code=None)
        ]

    records = (
        make_denied_run(0, 4, 0)
        + make_denied_run(100, 5, 60)
        + make_denied_run(200, 5, 61)
    )
    assert_rows_equal(
        run("denied_request_runs", log_entries=records),
        [(IP, 1, 100, 100, 5, True), (IP, 2, 200, 200, 5, False)],
    )


def test_periodicity_requires_80_percent_of_intervals_within_10_percent_tolerance(run):
    def make_requests(host, *intervals):
        return [
            make_host_entry(sum(intervals[:count]), host)
            for count in range(len(intervals) + 1)
        ]

    records = make_requests("steady", *[10] * 6, 9, 11, 12, 12) + make_requests(
        "loose", *[10] * 7, 12, 12, 12
    )
    records += make_requests("few", *[10] * 9)
    assert_rows_equal(
        run("periodic_clients", log_entries=records), [(IP, "steady", 10, 10, 8)]
    )


@pytest.mark.parametrize("copies", [1, 5000])
def test_periodicity_handles_day_boundaries_duplicates_invalid_rows_and_skew(
    run, copies
):
    records = [
        make_host_entry(DAY - 35 + 10 * n + delay, "midnight")
        for n in range(12)
        for delay in (0, 0.5)
    ]
    records += [
        make_host_entry(2 * DAY * n, "slow", client)
        for n in range(11)
        for client in (IP, "other", None)
    ]
    records += [make_host_entry(DAY + 5, "midnight")] * copies + [
        make_host_entry(10 * n, "few") for n in range(10)
    ] * 2
    records += [make_host_entry(ts, "slow") for ts in (-0.5, -2 * DAY, 1e15, "nan")] + [
        {**make_host_entry(0, "slow"), "ts": None}
    ]
    records += [
        make_entry(10 * n, url=url) for n in range(11) for url in (None, "", "-")
    ]
    expected_slow_rows = [
        (client, "slow", 10, 2 * DAY, 10) for client in (IP, "other", None)
    ]
    assert_rows_equal(
        run("periodic_clients", log_entries=records),
        [(IP, "midnight", 11, 10, 11), *expected_slow_rows],
    )


def test_detects_shared_accounts_within_a_minute_across_hour_boundaries(run):
    requests = [
        (HOUR - 1, "b"),
        (HOUR + 59, "a"),
        (HOUR + 120, "c"),
        (0, "a"),
        (9000, "c"),
        (9020, "c"),
        (9013, "d"),
        (0, "-"),
    ]
    records = [make_entry(ts, address, user_name="ann") for ts, address in requests]
    assert_rows_equal(
        run("shared_accounts", log_entries=records),
        [("ann", "a", "b", 60, 2, 1), ("ann", "c", "d", 7, 3, 1)],
    )


def test_traffic_breakdown_uses_unknown_for_missing_values_and_null_for_subtotals(run):
    records = [
        make_entry(
            0,
            http_method=None,
            response_code="NONE/-",
            response_type="Text/HTML;charset=x",
        )
    ]
    expected = [
        (a, b, c, 1, 1, 101)
        for a in ("unknown", None)
        for b in ("unknown", None)
        for c in ("text/html", None)
    ]
    assert_rows_equal(run("traffic_breakdown", log_entries=records), expected)


def test_subtotals_count_distinct_non_null_clients(spark, tmp_path):
    dimension_values = product(
        ["GET", None], ["200", "TCP_MISS/404"], ["text/html", "-"]
    )
    records = [
        make_entry(
            0,
            f"client-{client_id}",
            http_method=method,
            response_code=code,
            response_type=media_type,
        )
        for client_id, client_values in enumerate(
            list(combinations(dimension_values, 3))[::3]
        )
        for method, code, media_type in client_values * 2
    ]
    records += [
        make_entry(0, None),
        make_entry(0, ""),
        make_entry(0, None, http_method="put", header_size=None),
    ]
    data_dir = add_rows(tmp_path, log_entries=records)
    result_df = JOBS["traffic_breakdown"](spark, data_dir)
    assert_matches_sql(result_df, data_dir, "traffic_breakdown")
    expected = [
        ("PUT", status, media_type, 1, 0, 0)
        for status in ("2xx", None)
        for media_type in ("text/html", None)
    ]
    assert_rows_equal(result_df.filter("http_method = 'PUT'"), expected)


def test_host_matching_ignores_case_and_port(run):
    records = [make_entry(0, "b", url="A.test:443", response_code="TCP_HIT/200")]
    records += [make_entry(0, "a", response_code=None), make_entry(0, url="/")]
    assert_rows_equal(
        run("host_report", log_entries=records),
        [("a.test", 2, 2, 202, 0.5, 101, "a", 1)],
    )
    lines = feed(
        line(5, url="A.TEST:80"),
        line(7.1, "b", url="x.a.test"),
        line(7.9, "a", url="x.a.test"),
    )
    assert_rows_equal(
        run("newly_seen_hosts", log_entries=records, log_lines=lines),
        [("x.a.test", 7, "a", 2, 2)],
    )


def test_fetch_is_avoidable_within_an_hour_of_previous_same_size_fetch(run):
    records = [
        make_entry(0),
        make_entry(HOUR),
        make_entry(2 * HOUR + 1),
        make_entry(1, response_size=700),
    ]
    assert_rows_equal(
        run("cache_saving_candidates", log_entries=records),
        [("http://a.test/", 4, 1, 100)],
    )
    curve_df = run("cache_lifetime_curve", log_entries=records).filter(
        f"lifetime_seconds = {HOUR}"
    )
    assert_rows_equal(curve_df, [(HOUR, 1, 0.25, 100, 0.1, 1000 / 24)])


def test_missing_cache_result_is_reported_as_unknown(run):
    records = [
        make_entry(0, response_code=code)
        for code in ("TCP_HIT/200", "200", "/200", None)
    ]
    expected = [
        (day(0), "TCP_HIT", 1, 101, 0.25, 0.25),
        (day(0), "unknown", 3, 303, 0.75, 0.75),
    ]
    assert_rows_equal(run("cache_result_report", log_entries=records), expected)


def test_oversized_detection_requires_100_responses_per_media_type(run):
    records = [
        make_entry(0, response_size=size, response_type=f"of/{count}")
        for count in (99, 100)
        for size in range(count)
    ]
    assert_rows_equal(
        run("oversized_responses", log_entries=records),
        [(0.0, IP, "http://a.test/", "of/100", 99, 98)],
    )


def test_most_specific_domain_rule_sets_category_and_overrides_block(run):
    rules = make_rules(
        ("A.test", "news", True), ("a.test", "late", False), ("x.a.test", None, None)
    )
    records = [
        make_host_entry(0, host)
        for host in ("a.test", "y.a.test", "x.a.test", "ba.test")
    ]
    usage_df = run("category_usage", log_entries=records, domain_rules=rules)
    assert_rows_equal(
        usage_df, [(day(0), "news", 2, 1, 202), (day(0), "uncategorized", 2, 1, 202)]
    )
    lines = feed(
        *(line(**record) for record in records), line(0, response_code="TCP_DENIED/403")
    )
    alerts_df = run("stream_blocked_requests", log_lines=lines * 2, domain_rules=rules)
    assert_rows_equal(
        alerts_df.select("host", "rule_id"), [("a.test", 1), ("y.a.test", 1)]
    )


def test_null_response_code_does_not_mark_rule_as_leaking(run):
    rules = make_rules(
        ("tight", None, True),
        ("loose", None, True),
        ("LOOSE", None, True),
        ("idle", None, True),
    )
    responses = [
        ("tight", "TCP_DENIED/403"),
        ("tight", None),
        ("loose", "TCP_DENIED/403"),
        ("loose", "TCP_MISS/200"),
    ]
    records = [make_host_entry(0, host, response_code=code) for host, code in responses]
    audit_df = run("domain_rule_audit", log_entries=records, domain_rules=rules)
    assert_rows_equal(
        audit_df.select("requests", "denied_requests", "served_requests", "finding"),
        [
            (2, 1, 0, "sound"),
            (2, 1, 1, "leaking"),
            (0, 0, 0, "duplicate"),
            (0, 0, 0, "unused"),
        ],
    )


def test_error_spike_requires_five_errors_and_50_percent_hourly_error_rate(run):
    def make_hourly_entries(hour, error_count, other_count):
        return [
            make_entry(hour * HOUR, response_code=code)
            for code in ["503"] * error_count + [None] * other_count
        ]

    records = (
        make_hourly_entries(0, 5, 5)
        + make_hourly_entries(1, 5, 6)
        + make_hourly_entries(2, 4, 0)
    )
    assert_rows_equal(
        run("host_error_spikes", log_entries=records), [("a.test", 0, 10, 5, 1, 9 / 15)]
    )


def test_recurring_destination_address_starts_a_new_period(run):
    observations = [
        (0, "DIRECT/b"),
        (0, "DIRECT/a"),
        (2, "DIRECT/a"),
        (3, "DIRECT/b"),
        (4, "PARENT/c"),
        (5, "DIRECT/a"),
    ]
    periods_df = run(
        "destination_history",
        log_entries=[
            make_entry(day_offset * DAY, destination_ip=destination)
            for day_offset, destination in observations
        ],
    )
    assert_rows_equal(
        periods_df.drop("host"),
        [(day(0), day(3), "a", 2), (day(3), day(5), "b", 1), (day(5), None, "a", 1)],
    )


def test_host_transitions_skip_images_and_time_out_after_thirty_minutes(run):
    records = [
        make_host_entry(0, "a"),
        make_host_entry(1, "x", response_type="image/png"),
        make_host_entry(1800, "b"),
        make_host_entry(3601, "c"),
        make_host_entry(3601, "a"),
    ]
    assert_rows_equal(
        run("host_transitions", log_entries=records),
        [("a", "b", 1, 1, 0.5), ("a", "c", 1, 1, 0.5)],
    )


def test_companion_hosts_require_jaccard_similarity_of_at_least_half(run):
    clients_by_host = {"a": "123456", "b": "345678", "c": "56789xy", "few": "1234"}
    records = [
        make_host_entry(0, host, client)
        for host, clients in clients_by_host.items()
        for client in clients
    ]
    assert_rows_equal(
        run("companion_hosts", log_entries=records), [("a", "b", 6, 6, 4, 0.5)]
    )


def test_weekly_changes_include_hosts_seen_only_in_previous_week(run):
    records = [make_host_entry(4 * DAY, "gone")] * 2 + [
        make_host_entry(4 * DAY + WEEK, "new"),
        make_host_entry(4 * DAY + 3 * WEEK, "after a pause"),
    ]
    changes_df = run("weekly_host_changes", log_entries=records).select(
        "place", "host", "bytes_change", "all_hosts_change"
    )
    assert_rows_equal(changes_df, [(1, "gone", -202, -101), (2, "new", 101, -101)])

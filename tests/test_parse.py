"""Tests for parsing individual log lines. The malformed lines are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import assert_rows_equal, line, read_table_rows
from tollbook import classify_lines, parse_lines, reject_lines
from tollbook.functions import fields
from tollbook.plans.quality.rejects import (
    line_pattern,
    rejected_line_patterns,
    rejected_lines,
)

SQUID_LINE = "1709510494.307    162 10.39.160.5 TCP_MISS/200 1173 GET http://a.test/i.gif? ann DIRECT/192.0.2.7 image/gif"
SQUID_FIELDS = (
    *(1709510494.307, 162, "10.39.160.5", "TCP_MISS/200", 1173),
    *("GET", "http://a.test/i.gif?", "ann", "DIRECT/192.0.2.7", "image/gif"),
)


def frame(spark, values, column="line"):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def make_line_with_numbers(ts="1", header_size="2", response_size="3"):
    return f"{ts} {header_size} ip code {response_size} GET / user route type"


def test_parse_ignores_extra_whitespace_and_trailing_tokens(spark):
    variants = [
        SQUID_LINE,
        f" \t{SQUID_LINE}\r\n",
        SQUID_LINE.replace(" ", "\x0b\x0c"),
        f"{SQUID_LINE} one more",
    ]
    assert_rows_equal(
        parse_lines(frame(spark, variants)).drop("line"), [SQUID_FIELDS] * 4
    )


def test_parse_handles_irregular_separator_at_any_position(spark):
    tokens = [*SQUID_LINE.split(), "more"]
    variants = [
        " ".join(tokens[:position]) + separator + " ".join(tokens[position:])
        for position in range(len(tokens) + 1)
        for separator in ("\t", "\n", "  ", " \r")
    ]
    assert_rows_equal(
        parse_lines(frame(spark, variants)).drop("line"), [SQUID_FIELDS] * len(variants)
    )


def test_numeric_fields_preserve_sign_and_64_bit_range(spark):
    cases = {
        make_line_with_numbers("-0.5", "+7", "007"): (-0.5, 7, 7),
        make_line_with_numbers("1.5E3", -1, 2**31): (1500.0, -1, 2**31),
        make_line_with_numbers(-(2**63), -(2**63), 2**63 - 1): (
            -(2.0**63),
            -(2**63),
            2**63 - 1,
        ),
    }
    assert_rows_equal(
        parse_lines(frame(spark, cases)).select("ts", "header_size", "response_size"),
        cases.values(),
    )


def test_reject_reason_is_first_failed_check(spark):
    cases = {
        None: "too_few_fields",
        "": "too_few_fields",
        "x y ip code z GET / user route ": "too_few_fields",
        make_line_with_numbers().replace(" ", "\u00a0", 1): "too_few_fields",
        make_line_with_numbers("x", "y", "z"): "bad_timestamp",
        make_line_with_numbers("1", "y", "z"): "bad_header_size",
        **{
            make_line_with_numbers(ts): "bad_timestamp"
            for ts in ["nan", "-Infinity", "1e30", "1f", "0x1p3", "1_0", 2**63 - 1]
        },
        **{
            make_line_with_numbers(response_size=size): "bad_response_size"
            for size in ["-", "7.0", "1,024", "\u0663", 2**63]
        },
    }
    assert_rows_equal(reject_lines(frame(spark, cases)), cases.items())
    assert parse_lines(frame(spark, cases)).isEmpty()


def test_classified_line_has_either_fields_or_reject_reason(spark):
    invalid_line = make_line_with_numbers(response_size="-")
    expected = [
        (SQUID_LINE, *SQUID_FIELDS, None),
        (invalid_line, *[None] * 10, "bad_response_size"),
    ]
    assert_rows_equal(
        classify_lines(frame(spark, [SQUID_LINE, invalid_line])), expected
    )


def test_parse_matches_python_reference(spark, awkward):
    expected = brute_force.parse_records(
        row["line"] for row in read_table_rows(awkward, "log_lines")
    )
    parsed_df = parse_lines(spark.read.parquet(f"{awkward}/log_lines.parquet"))
    assert_rows_equal(
        parsed_df.select("ts", "client_ip", fields.record_bytes()), expected
    )


def test_extracts_host_from_url(spark):
    cases = {
        "HTTPS://WWW.A.Test:8443/x": "www.a.test",
        "a.test:443": "a.test",
        "ftp://one@two@a.test#@b": "a.test",
        "a.test?next=http://b.test/": "a.test",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "h2c://a.test/": "h2c:",
        **dict.fromkeys(["/path", "-", "http://", "http://:80/", "", None]),
    }
    assert_rows_equal(
        frame(spark, cases, "url").select("url", fields.host()), cases.items()
    )


def test_host_regex_matches_stepwise_extraction(spark):
    def extract_host(url):
        authority = re.split("[/?#]", re.sub(r"\A[A-Za-z]+://", "", url))[0]
        return re.sub(r":[0-9]+\Z", "", authority.rpartition("@")[2]) or None

    urls = [
        "".join(parts)
        for parts in product(["", "a", "1", ":", "@", "/", "://"], repeat=5)
    ]
    urls += [token * 20_000 for token in ("a:", "a@", ":1", "a")]
    assert_rows_equal(
        frame(spark, urls, "url").select("url", fields.host()),
        zip(urls, map(extract_host, urls)),
    )


def test_extracts_status_from_response_code(spark):
    cases = {
        "TCP_MISS/200": 200,
        "407": 407,
        "A/B/000": 0,
        **dict.fromkeys(["X407", "A/4070", "200/-", "200\n", None]),
    }
    assert_rows_equal(
        frame(spark, cases, "response_code").select("response_code", fields.status()),
        cases.items(),
    )


@pytest.mark.parametrize(
    ("text", "shape"),
    [
        ("  ", "<blank>"),
        (SQUID_LINE[:60], "<decimal> <int> <ip> <result> <int> <method> <word>"),
        (
            line(5, response_size="-"),
            "<decimal> <int> <ip> <result> - <method> <url> <user> <route> <type>",
        ),
        ("GET /a ann NONE/- -", "<method> <url> <user> <route> <type>"),
        ("10.0.0.1 - - [08/03/2024:12:12:45 +0000]", "<ip> - <user> <time>"),
        ("nan 1,024 18446744073709551615", "nan <grouped-number> <long-int>"),
        ("1.5\u00a02", "<decimal> <odd-space> <int>"),
        (
            "2024/03/13 10:00:45| worker 7 gave up on 2001:db8::1",
            "<time> <word> <int> <word> <ip>",
        ),
    ],
)
def test_line_pattern(spark, text, shape):
    assert frame(spark, [text]).select(line_pattern(col("line"))).first()[0] == shape


def test_patterns_account_for_every_rejected_line(spark, data_dir, tmp_path):
    rejected_df = rejected_lines(spark, data_dir, tmp_path)
    patterns_df = rejected_line_patterns(spark, data_dir)
    assert_rows_equal(
        patterns_df.groupBy("reason").sum("line_count"),
        rejected_df.groupBy("reason").count().collect(),
    )
    assert patterns_df.filter(
        line_pattern(col("example_line")) != col("pattern")
    ).isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"), rejected_df.collect()
    )

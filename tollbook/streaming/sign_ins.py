"""Streaming jobs for authenticated users: sessionization, and matching login challenges to retries."""

from __future__ import annotations

import heapq
from functools import reduce
from http import HTTPStatus
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions import fields
from tollbook.functions.clock import (
    DAY,
    MINUTE,
    date_of,
    to_utc_date,
    time_bucket_start,
)
from tollbook.operators.joins import semi_join
from tollbook.operators.ordered import (
    with_quantile_blocks,
    with_overlapping_blocks,
    with_running_aggregates,
)
from tollbook.operators.records import filter_dated_records
from tollbook.operators.sessions import (
    SESSION_GAP,
    to_spans,
    aggregate_spans_by_slot,
    merge_sessions,
)
from tollbook.sources.layered import LayeredTable
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import stream_table
from tollbook.sources.workspace import cached, materialize, resolve_output_folder
from tollbook.streaming.batches import (
    batch_writer,
    process_available_data,
    is_in,
    collect_time_buckets,
)

RETRY_WINDOW_SECONDS = 10

_COUNTERS = ["requests", "bytes_count"]
_SKIPPED_GAPS = 15
_ATTEMPT_SCHEMA = (
    "period bigint, client_ip string, url string, ts double, user_name string"
)
_PERIOD = 5 * MINUTE
_CHALLENGE_KEYS = ["period", "client_ip", "url"]


def user_sessions(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the user session table, including open sessions, partitioned by the date of the last request."""
    schema = (
        "user_name string, start_second bigint, end_second bigint, requests bigint, bytes_count bigint, "
        "end_day date"
    )
    return PartitionedTable(spark, f"{output_dir}/sessions", schema, "end_day")


def user_session_writer(
    records: DataFrame, output_dir: str, gap: int = SESSION_GAP
) -> DataStreamWriter:
    """Merge each batch into the stored user sessions. A late record may extend a session or merge two.

    Stored sessions that the batch could affect are retracted by negating their counters, and the merged
    sessions are added, so a stale session is removed in the same write that stores its replacement.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = user_sessions(batch_df.sparkSession, output_dir)
        if table.has_merged(batch_id):
            return
        with cached(
            aggregate_spans_by_slot(
                to_spans(batch_df), ["user_name"], gap, _COUNTERS
            ).drop("slot")
        ) as new_spans:
            candidate_sessions = _read_candidate_sessions(table, new_spans, gap)
            merged = merge_sessions(
                candidate_sessions.unionByName(new_spans), ["user_name"], gap, _COUNTERS
            )
            retractions = candidate_sessions.withColumns(
                {name: -col(name) for name in _COUNTERS}
            )
            table.add(
                merged.unionByName(retractions).withColumn(
                    "end_day", to_utc_date("end_second")
                ),
                batch_id,
                _COUNTERS,
            )

    authenticated = filter_dated_records(records).filter(
        col("user_name") != fields.MISSING_VALUE
    )
    return batch_writer(
        authenticated.select(
            "user_name", "epoch_second", "header_size", "response_size"
        ),
        output_dir,
        process_batch,
    )


def _read_candidate_sessions(
    table: PartitionedTable, spans: DataFrame, gap: int
) -> DataFrame:
    """Read stored sessions for the users in ``spans`` that fall within ``gap`` seconds of those spans' days.

    The largest gaps between those days are excluded from the scan, so that a single outlier timestamp does not
    cause a full table scan and rewrite.
    """
    days = sorted(
        spans.agg(collect_set(time_bucket_start("start_second", DAY))).first()[0]
    )
    if not days:
        return spans
    skipped_gaps = sorted(
        heapq.nlargest(
            _SKIPPED_GAPS, pairwise(days), key=lambda pair: pair[1] - pair[0]
        )
    )
    range_bounds = [days[0], *chain(*skipped_gaps), days[-1]]
    range_filters = [
        (col("end_second") >= first_day - gap)
        & (col("start_second") <= last_day + DAY + 2 * gap)
        for first_day, last_day in zip(range_bounds[::2], range_bounds[1::2])
    ]
    stored_sessions = table.read(
        day for day in table.partitions() if day >= str(date_of(days[0] - gap))
    )
    return (
        stored_sessions.filter(reduce(or_, range_filters))
        .join(spans, "user_name", "left_semi")
        .select(*spans.columns)
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each authenticated user's browsing sessions, tracked across client IPs."""
    output_dir = resolve_output_folder(spark, output_dir, "user_sessions")
    process_available_data(
        spark,
        user_session_writer(stream_table(spark, data_dir, "log_entries"), output_dir),
    )
    return user_sessions(spark, output_dir).read().drop("end_day")


def login_challenges(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the table of login challenges, each with the earliest matching retry seen so far."""
    schema = "client_ip string, url string, challenge_ts double, retry_ts double, user_name string"
    earliest_retry = F.min(when(isnotnull("retry_ts"), struct("retry_ts", "user_name")))
    aggregates = [
        earliest_retry[name].alias(name) for name in ("retry_ts", "user_name")
    ]
    return LayeredTable(
        spark,
        f"{output_dir}/challenges",
        schema,
        ["challenge_ts", "client_ip", "url"],
        aggregates,
    )


def login_retry_writer(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Match each 407 to the client's earliest authenticated request for that URL in the next ten seconds.

    Either may arrive first, so both are stored, sorted by time. Each batch recomputes the matches for challenges
    that share a five-minute period, client and URL with any of its rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = materialize(_assign_periods(batch_df))
        attempt_table = LayeredTable(
            batch_df.sparkSession,
            f"{output_dir}/attempts",
            _ATTEMPT_SCHEMA,
            new_attempts.columns,
        )
        history = attempt_table.unfolded().filter(
            is_in("period", collect_time_buckets(new_attempts, "period"))
        )
        matches = _match_challenges_to_retries(
            new_attempts.unionByName(semi_join(history, new_attempts, _CHALLENGE_KEYS))
        )
        login_challenges(batch_df.sparkSession, output_dir).add(matches, batch_id)
        attempt_table.add(new_attempts, batch_id)

    is_challenge = fields.status().eqNullSafe(
        HTTPStatus.PROXY_AUTHENTICATION_REQUIRED.value
    )
    attempts = (
        filter_dated_records(records)
        .filter(
            col("url").isNotNull()
            & (fields.authenticated_user().isNotNull() | is_challenge)
        )
        .select(
            "client_ip",
            "url",
            "ts",
            when(~is_challenge, col("user_name")).alias("user_name"),
        )
    )
    return batch_writer(attempts, output_dir, process_batch)


def _assign_periods(attempts: DataFrame) -> DataFrame:
    """Assign a ``period``. Retries near its start are copied to the previous one, where they may match a challenge."""
    overlap_offset = when(isnull("user_name"), 0).otherwise(-RETRY_WINDOW_SECONDS)
    bucketed = with_overlapping_blocks(
        attempts.withColumn("epoch_second", fields.epoch_second()),
        _PERIOD,
        overlap_offset,
    )
    return bucketed.withColumnRenamed("block", "period").select(
        *_CHALLENGE_KEYS, "ts", "user_name"
    )


def _match_challenges_to_retries(attempts: DataFrame) -> DataFrame:
    """Match challenges (rows with a null ``user_name``) to the next retry within the window using a backward fill."""
    is_challenge = isnull("user_name")
    candidate_attempts = materialize(
        semi_join(attempts, attempts.filter(is_challenge), _CHALLENGE_KEYS)
    )
    blocks = with_quantile_blocks(candidate_attempts, col("ts")).distinct()
    next_retry = (F.min, when(~is_challenge, struct("ts", "user_name")))
    matched_retry = when(
        col("retry.ts") - col("ts") <= RETRY_WINDOW_SECONDS, col("retry")
    )
    return (
        with_running_aggregates(
            blocks,
            _CHALLENGE_KEYS,
            -col("block"),
            [desc("ts"), is_challenge],
            retry=next_retry,
        )
        .filter(is_challenge)
        .select(
            "client_ip",
            "url",
            col("ts").alias("challenge_ts"),
            matched_retry["ts"].alias("retry_ts"),
            matched_retry["user_name"].alias("user_name"),
        )
    )


def stream_login_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each proxy login challenge with the authenticated retry that followed it, if any."""
    output_dir = resolve_output_folder(spark, output_dir, "login_retries")
    process_available_data(
        spark,
        login_retry_writer(stream_table(spark, data_dir, "log_entries"), output_dir),
    )
    return login_challenges(spark, output_dir).read()

"""Detection of clients with many consecutive denied requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    when,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import MINUTE
from tollbook.operators.ordered import with_quantile_blocks, with_running_aggregates
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

# Unauthorized, Forbidden, and Proxy Authentication Required.
DENIAL_STATUS_CODES = (401, 403, 407)


def find_denial_streaks(
    records: DataFrame, min_length: int = 5, follow_up_seconds: int = MINUTE
) -> DataFrame:
    """Find each client's streaks of at least ``min_length`` consecutive denials, numbered in time order.

    ``got_through`` indicates whether a request was accepted within ``follow_up_seconds`` of the streak's end.
    At equal ``ts``, denials sort first. A streak is keyed by the accepted request that ends it,
    whose timestamp is back-filled with a running minimum.
    """
    second = fields.epoch_second()
    block = col("block")
    is_denied = coalesce(fields.status().isin(*DENIAL_STATUS_CODES), lit(False))
    per_timestamp = materialize(
        filter_dated_records(records)
        .withColumn("refused", is_denied)
        .groupBy("client_ip", "ts")
        .agg(
            count_if("refused").alias("attempts"),
            bool_or(~col("refused")).alias("accepted"),
        )
    )
    next_accepted = (F.min, when(col("accepted"), col("ts")))
    blocks = with_quantile_blocks(per_timestamp, col("ts"))
    streaks = materialize(
        with_running_aggregates(
            blocks, ["client_ip"], -block, [desc("ts")], ended_by=next_accepted
        )
        .filter(col("attempts") > 0)
        .groupBy("client_ip", "ended_by")
        .agg(
            F.min(second).alias("start_second"),
            F.max(second).alias("end_second"),
            *sum_columns("attempts"),
            F.min(block).alias("block"),
        )
        .filter(col("attempts") >= min_length)
    )
    numbered = with_running_aggregates(
        streaks,
        ["client_ip"],
        block,
        [asc_nulls_last("ended_by")],
        run_no=(F.sum, lit(1)),
    )
    within_follow_up = (
        col("ended_by").cast("bigint") - col("end_second") <= follow_up_seconds
    )
    was_accepted = coalesce(within_follow_up, lit(False)).alias("got_through")
    return numbered.select(
        "client_ip", "run_no", "start_second", "end_second", "attempts", was_accepted
    )


def denied_request_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of five or more denials, as in brute-force attacks, and whether an accepted request followed."""
    return find_denial_streaks(read_table(spark, data_dir, "log_entries"))

"""Concurrent proxy clients, which determine the number of seat licences required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    transform,
)

from tollbook.functions.clock import (
    DAY,
    to_utc_date,
    time_bucket_index,
    time_bucket_start,
)
from tollbook.operators.ordered import with_running_aggregates
from tollbook.operators.records import filter_dated_records
from tollbook.operators.sessions import SESSION_GAP, to_spans, merge_sessions
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def compute_daily_peak_seats(
    records: DataFrame, timeout: int = SESSION_GAP
) -> DataFrame:
    """Return seats acquired, peak concurrent seats and the peak's first second for each day with records.

    A client holds a seat until ``timeout`` seconds after its last request. Each session emits a +1 and
    a -1 event, whose running sum is the seats in use. A 0 event at midnight captures each day's opening count.
    """
    start = col("start_second")
    end = col("end_second")
    second = col("epoch_second")

    def make_event(timestamp: Column, delta: int = 0) -> Column:
        return struct(timestamp.alias("epoch_second"), lit(delta).alias("change"))

    midnight_events = transform(
        sequence(time_bucket_start(start, DAY), end, lit(DAY)),
        lambda ts: make_event(ts),
    )
    events = concat(
        array(make_event(start, 1), make_event(end + timeout + 1, -1)), midnight_events
    )
    delta = col("change")
    deltas_per_second = materialize(
        merge_sessions(
            to_spans(filter_dated_records(records)), ["client_ip"], timeout, []
        )
        .select(inline(events))
        .groupBy(second)
        .agg(
            F.sum(delta).alias("change"),
            count_if(delta == 1).alias("taken"),
            bool_or(delta == 0).alias("day_has_records"),
        )
    )
    return (
        with_running_aggregates(
            deltas_per_second,
            [],
            time_bucket_index(second, DAY),
            [second],
            held=(F.sum, delta),
        )
        .groupBy(to_utc_date(second).alias("log_day"))
        .agg(
            F.sum("taken").alias("seats_taken"),
            F.max("held").alias("peak_seats"),
            min_by(second, struct(-col("held"), second)).alias("peak_second"),
            bool_or("day_has_records").alias("day_has_records"),
        )
        .filter("day_has_records")
        .drop("day_has_records")
    )


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent client sessions per day."""
    return compute_daily_peak_seats(read_table(spark, data_dir, "log_entries"))

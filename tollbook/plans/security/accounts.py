"""Detection of accounts used concurrently from two IP addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_overlap,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import HOUR, MINUTE, time_bucket_index
from tollbook.functions.fields import MISSING_VALUE
from tollbook.operators.joins import salted_join
from tollbook.operators.ordered import with_overlapping_blocks
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_concurrent_use(records: DataFrame) -> DataFrame:
    """Find pairs of IPs that used the same account within a minute of each other, with their smallest time gap.

    Activity is aggregated to one row per user, IP and clock hour, including the minute after that hour. Two IPs
    therefore join once per hour in which both are active, regardless of the number of requests or active minutes.
    A bitmask of active minutes prunes most pairs before their individual seconds are compared.
    """
    identified_records = filter_dated_records(records).filter(
        (col("user_name") != MISSING_VALUE) & (col("client_ip") != MISSING_VALUE)
    )
    offset = (col("epoch_second") - col("block") * HOUR).cast("int")
    minute_bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        time_bucket_index(offset, MINUTE).cast("int"),
    )
    hourly_activity = materialize(
        with_overlapping_blocks(
            identified_records.groupBy(
                "user_name", "client_ip", "epoch_second"
            ).count(),
            HOUR,
            -MINUTE,
        )
        .groupBy("user_name", "client_ip", "block")
        .agg(
            collect_list(offset).alias("seconds"),
            bit_or(minute_bit).alias("minutes"),
            F.sum(when(~col("borrowed"), col("count"))).alias("requests"),
        )
    )
    activity = struct("client_ip", "seconds", "minutes")
    left, right = (
        hourly_activity.select("user_name", "block", activity.alias(side))
        for side in "ab"
    )
    a, b = col("a"), col("b")
    nearby_minutes_mask = (
        a["minutes"]
        .bitwiseOR(shiftleft(a["minutes"], 1))
        .bitwiseOR(shiftright(a["minutes"], 1))
    )
    pairs = (
        salted_join(left, right, ["user_name", "block"])
        .filter(
            (a["client_ip"] < b["client_ip"])
            & (nearby_minutes_mask.bitwiseAND(b["minutes"]) != 0)
        )
        .groupBy(
            "user_name", a["client_ip"].alias("ip_a"), b["client_ip"].alias("ip_b")
        )
        .agg(
            F.min(_min_gap(a["seconds"], b["seconds"]))
            .cast("bigint")
            .alias("closest_gap")
        )
        .filter(col("closest_gap") <= MINUTE)
    )
    totals = hourly_activity.groupBy("user_name", "client_ip").agg(
        *sum_columns("requests")
    )
    for side in "ab":
        pairs = pairs.join(
            totals.toDF("user_name", f"ip_{side}", f"requests_{side}"),
            ["user_name", f"ip_{side}"],
        )
    return pairs.select(
        "user_name", "ip_a", "ip_b", "closest_gap", "requests_a", "requests_b"
    )


def _min_gap(a: Column, b: Column) -> Column:
    """Return the smallest gap between a second in array ``a`` and a second in array ``b``.

    Each value is tagged with its source array in the lowest bit. After merging and sorting, the closest pair is
    adjacent, so only neighbours with different tags are compared.
    """

    def gap_between(current: Column, following: Column) -> Column:
        return when(
            (following - current) % 2 == 1,
            shiftright(following, 1) - shiftright(current, 1),
        )

    def min_adjacent_gap(merged: Column) -> Column:
        return array_min(
            zip_with(merged, F.slice(merged, 2, size(merged)), gap_between)
        )

    tagged = concat(
        transform(a, lambda second: 2 * second),
        transform(b, lambda second: 2 * second + 1),
    )
    return when(arrays_overlap(a, b), 0).otherwise(
        transform(array(sort_array(tagged)), min_adjacent_gap)[0]
    )


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts used from two IP addresses within a minute of each other."""
    return find_concurrent_use(read_table(spark, data_dir, "log_entries"))

"""Anomaly detection on each client's daily activity.

Each day is compared with a leave-one-out baseline of the same client's other active days. Its
``score`` is the sum of three components, each near 0 on a normal day and near 1 on an anomalous one:

* ``volume_score``: the absolute z-score of the log request count, divided by four. It has no upper
  bound. A drop gets a quarter of the weight of a spike, since a day with very few requests is usually
  a day off or an outlier timestamp.
* ``hours_score``: the excess over the baseline in the share of active hours of day seen on no other day.
* ``hosts_score``: the excess over the baseline in the share of hosts visited on no other day.

A client with too little history falls back to a volume baseline computed across all clients. Its other
two components are 0, and its ``baseline`` is ``all_clients`` rather than ``own``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    when,
)

from tollbook.functions.clock import hour_of_day
from tollbook.operators.ordered import with_global_row_number
from tollbook.operators.records import filter_dated_records, with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

# Smoothing priors. Each client gets one pseudo-day of this variance, so a constant or short history does not
# produce overconfident scores. Likewise, each day gets this pseudo-count of normal hours or hosts.
_PRIOR_VARIANCE = 1.0
_PRIOR_ITEMS = 3
_ANOMALY_THRESHOLD = 4
_DROP_WEIGHT = 0.25


def build_daily_profiles(records: DataFrame) -> DataFrame:
    """Count requests, active hours and hosts per client and day, plus the hours and hosts unique to that day."""
    keys = ["client_ip", "hour", "host"]
    is_hour_row = col("hour").isNotNull()
    is_host_row = col("host").isNotNull()
    is_unique_to_day = col("days") == 1
    return (
        with_host(filter_dated_records(records))
        .withColumn("hour", hour_of_day("epoch_second"))
        .groupingSets(
            [["client_ip", "log_day", "hour"], ["client_ip", "log_day", "host"]],
            *keys,
            "log_day",
        )
        .count()
        .withColumn("days", count("*").over(Window.partitionBy(*keys)))
        .groupBy("client_ip", "log_day")
        .agg(
            F.sum(when(is_hour_row, col("count"))).alias("requests"),
            count("hour").alias("active_hours"),
            count_if(is_hour_row & is_unique_to_day).alias("unusual_hours"),
            count("host").alias("host_count"),
            count_if(is_host_row & is_unique_to_day).alias("unusual_hosts"),
        )
    )


def rank_unusual_days(records: DataFrame, min_baseline_days: int = 3) -> DataFrame:
    """Rank all client-days by descending ``score``, each with its ``baseline`` and ``main_reason``."""
    profiles = materialize(build_daily_profiles(records))
    volume = log("requests")
    global_mean, global_variance = (
        value or 0.0 for value in profiles.agg(avg(volume), var_pop(volume)).first()
    )
    client_window = Window.partitionBy("client_ip")
    has_own_baseline = col("other_days") >= max(min_baseline_days, 1)
    baseline_days = when(has_own_baseline, col("other_days"))

    def baseline_mean(value: Column) -> Column:
        """Return the mean over the client's other days, or null if there are too few."""
        return (F.sum(value).over(client_window) - value) / baseline_days

    def excess_share(count_column: str, total_column: str) -> Column:
        share = col(count_column) / (col(total_column) + _PRIOR_ITEMS)
        return greatest(share - baseline_mean(share), lit(0.0))

    mean = coalesce(baseline_mean(volume), lit(global_mean))
    client_variance = (
        baseline_mean(volume * volume)
        - baseline_mean(volume) ** 2
        + _PRIOR_VARIANCE / baseline_days
    )
    variance = coalesce(client_variance, lit(global_variance + _PRIOR_VARIANCE))
    scaled_z_score = (volume - mean) / sqrt(variance) / _ANOMALY_THRESHOLD
    components = {
        "volume": F.abs(scaled_z_score)
        * when(scaled_z_score < 0, _DROP_WEIGHT).otherwise(1),
        "hours": excess_share("unusual_hours", "active_hours"),
        "hosts": excess_share("unusual_hosts", "host_count"),
    }
    # Round off floating-point noise from the summation order to keep the ranking deterministic.
    scores = {
        f"{name}_score": F.round(component, 6) for name, component in components.items()
    }
    named_scores = [
        struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
        for name in components
    ]
    scored = (
        profiles.withColumn("other_days", count("*").over(client_window) - 1)
        .withColumn("baseline", when(has_own_baseline, "own").otherwise("all_clients"))
        .withColumns({"usual_requests": F.round(exp(mean), 2), **scores})
        .withColumns(
            {
                "score": F.round(sum(map(col, scores)), 6),
                "main_reason": greatest(*named_scores)["name"],
            }
        )
    )
    return with_global_row_number(
        scored, [desc("score"), "client_ip", "log_day"]
    ).select("place", *scored.columns)


def unusual_client_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client-days by their deviation from the client's baseline volume, hours and hosts."""
    return rank_unusual_days(read_table(spark, data_dir, "log_entries"))

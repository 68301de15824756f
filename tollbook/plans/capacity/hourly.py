"""Anomaly detection and forecasting based on the daily seasonality of requests.

Records are aggregated by hour first, so all later steps process 24 rows per day of logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    percentile,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tollbook.functions.aggregates import zero_if_null
from tollbook.functions.clock import (
    HOUR,
    WEEK,
    to_utc_date,
    hour_of_day,
    is_weekend,
    midnight,
    time_bucket_start,
)
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

FORECAST_FROM = dt.date(2024, 2, 26)

# Weight of each of the two adjacent hours when smoothing an hour's baseline load.
_SMOOTHING = 0.15
# Maximum factor by which the forecast week's total may differ from the previous week's.
_MAX_CHANGE_FACTOR = 1.25
# Weight of each week relative to the following one. Seasonality changes more slowly than the level.
_LEVEL_DECAY = 0.5
_SEASONAL_DECAY = 0.9


def flag_unusual_hours(records: DataFrame, deviations: int = 5) -> DataFrame:
    """Label every hour of each day that has records with a ``verdict`` of ``surge``, ``drop`` or ``normal``.

    Each hour is compared with the same hour on all weekdays, or on all weekend days. It is flagged if it
    is more than ``deviations`` times the median absolute deviation (floored at 1) from their median.
    """
    hourly_counts = (
        filter_dated_records(records)
        .groupBy("log_day", hour_of_day("epoch_second").alias("hour"))
        .count()
        .groupBy("log_day")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select(
            "log_day",
            "hour_of_day",
            zero_if_null(try_element_at("counts", "hour_of_day")).alias("requests"),
        )
        .withColumn("weekend", is_weekend("log_day"))
    )
    hour_window = Window.partitionBy("weekend", "hour_of_day")

    def lower_median(value: str) -> Column:
        return (
            expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
            .over(hour_window)
            .cast("bigint")
        )

    excess = col("requests") - col("usual_requests")
    threshold = deviations * greatest("usual_deviation", lit(1))
    return (
        hourly_counts.withColumn("usual_requests", lower_median("requests"))
        .withColumn("usual_deviation", lower_median("abs(requests - usual_requests)"))
        .withColumn(
            "verdict",
            when(excess > threshold, "surge")
            .when(-excess > threshold, "drop")
            .otherwise("normal"),
        )
        .drop("weekend")
    )


def hourly_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's requests with the baseline for that time of day, flagging surges and drops."""
    return flag_unusual_hours(read_table(spark, data_dir, "log_entries"))


def forecast_week(records: DataFrame, first_day: dt.date) -> DataFrame:
    """Return predicted and actual requests for the 168 hours from ``first_day``, fitted on all earlier hours.

    The seasonal profile is the mean for each hour of the day, computed separately for weekdays and weekends
    and winsorized to suppress spikes and outages. The level is the mean weekly total, clamped to a range around
    the latest week's total. Both use exponentially decaying weights and ignore weeks without records.
    """
    forecast_start = midnight(first_day)
    hour = col("hour_start")
    requests = col("requests")
    weeks_back = col("weeks_back")
    counts = materialize(
        filter_dated_records(records.filter(col("ts") < forecast_start + WEEK))
        .groupBy(time_bucket_start("epoch_second", HOUR).alias("hour_start"))
        .agg(count("*").alias("requests"))
    )
    weeks = counts.select(
        ceil((forecast_start - hour) / WEEK).alias("weeks_back")
    ).union(records.sparkSession.range(1))
    week_start = forecast_start - weeks_back * WEEK
    hourly_counts = (
        weeks.distinct()
        .withColumn(
            "hour_start",
            explode(sequence(week_start, week_start + WEEK - HOUR, lit(HOUR))),
        )
        .join(counts, "hour_start", "left")
        .fillna(0)
        .withColumns(
            {"weekend": is_weekend(to_utc_date(hour)), "hour_of_day": hour_of_day(hour)}
        )
        .withColumn("week_total", F.sum(requests).over(Window.partitionBy(weeks_back)))
    )

    hour_window = Window.partitionBy("weekend", "hour_of_day")
    global_window = Window.partitionBy()
    history_age = when(weeks_back > 0, weeks_back)
    level_weight, seasonal_weight = (
        decay ** col("behind_latest") for decay in (_LEVEL_DECAY, _SEASONAL_DECAY)
    )
    frequency = zero_if_null(floor(1e9 * seasonal_weight))
    fitted = (
        hourly_counts.withColumn(
            "behind_latest", history_age - F.min(history_age).over(global_window)
        )
        .withColumn(
            "quartiles", percentile(requests, [0.25, 0.75], frequency).over(hour_window)
        )
        .withColumn("tamed", _clamp(requests, get("quartiles", 0), get("quartiles", 1)))
        .withColumn(
            "usual",
            try_divide(
                F.sum(seasonal_weight * col("tamed")).over(hour_window),
                F.sum(seasonal_weight).over(hour_window),
            ),
        )
        .withColumn(
            "level",
            F.sum(level_weight * col("week_total")).over(global_window)
            / F.sum(level_weight).over(global_window),
        )
        .withColumn("latest", min_by("week_total", history_age).over(global_window))
    )

    baseline = col("usual")
    latest_total = col("latest")
    before, after = (
        coalesce(shift(baseline).over(global_window.orderBy(hour)), baseline)
        for shift in (lag, lead)
    )
    forecast = fitted.filter(weeks_back == 0).withColumn(
        "shape", baseline + _SMOOTHING * (before + after - 2 * baseline)
    )
    share = coalesce(
        try_divide("shape", F.sum("shape").over(global_window)), lit(HOUR / WEEK)
    )
    level = _clamp(
        col("level"),
        latest_total / _MAX_CHANGE_FACTOR,
        latest_total * _MAX_CHANGE_FACTOR,
    )
    return forecast.select(
        hour,
        requests.alias("actual_requests"),
        zero_if_null(share * level).alias("predicted_requests"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM
) -> DataFrame:
    """Forecast a week of hourly requests from historical traffic, alongside the actual counts."""
    return forecast_week(read_table(spark, data_dir, "log_entries"), first_day)

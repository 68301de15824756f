"""Exact nearest-rank percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    floor,
    lit,
    log2,
    signum,
    when,
)

from tollbook.operators.joins import join_null_safe

_BUCKETS_PER_DOUBLING = 256


def nearest_rank(percent: int, size: Column) -> Column:
    """Return a percentile's 1-based rank, ``ceiling(percent * size / 100)``, using integer arithmetic."""
    return call_function("div", size.cast("bigint") * percent + 99, lit(100))


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``; about 32,000 buckets cover all bigints."""
    number = value.cast("double")
    return floor(signum(number) * log2(F.abs(number) + 1) * _BUCKETS_PER_DOUBLING)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column, **percentiles: int
) -> DataFrame:
    """Return one row per ``keys`` group with each named percentile (1 to 100) of the integer column ``value``.

    The first pass builds a weighted histogram with narrow buckets to find the bucket containing each
    percentile. The second sorts only the distinct values in those buckets, so no group is fully sorted.
    """
    bucketed = df.select(
        *keys,
        value,
        weight.alias("_weight"),
        magnitude_bucket(col(value)).alias("_band"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_band"))
    ranks = {
        name: nearest_rank(percent, F.sum("_weight").over(group_window))
        for name, percent in percentiles.items()
    }
    contains_rank = exists(
        array(*percentiles),
        lambda rank: (rank - col("_below")).between(1, col("_weight")),
    )
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns({"_below": cumulative_weight - col("_weight"), **ranks})
        .filter(contains_rank)
        .drop("_weight")
    )

    value_weights = bucketed.groupBy(*keys, "_band", value).agg(
        F.sum("_weight").alias("_weight")
    )
    position = col("_below") + F.sum("_weight").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    aggregates = [
        F.min(when(col("_position") >= col(name), col(value))).alias(name)
        for name in percentiles
    ]
    ranked = join_null_safe(value_weights, target_buckets, [*keys, "_band"]).withColumn(
        "_position", position
    )
    return ranked.groupBy(*keys).agg(*aggregates)

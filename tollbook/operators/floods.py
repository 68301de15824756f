"""Skew handling: use a single shuffle by key for most rows, and a more expensive plan only for hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tollbook.session import SHUFFLE_PARTITIONS, temporary_settings
from tollbook.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"
_BUCKETS_PER_TASK = 16
# Buckets up to this size cannot overload a task, regardless of their share of the input.
_MIN_SKEWED_ROWS = 4096


def route_skewed_keys(
    df: DataFrame, keys: Sequence[str], usual: Transform, flooded: Transform
) -> DataFrame:
    """Apply ``flooded`` to rows with skewed ``keys`` and ``usual`` to the rest, then union the results.

    A first pass counts rows in a fixed number of hash buckets per shuffle partition, regardless of key cardinality.
    A bucket is skewed if it exceeds half the average partition size; null keys are not counted. All rows for a key
    go through the same transform. ``df`` is scanned twice, or three times if skewed, so it should be cheap to read.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * num_partitions))
    bucket_sizes = dict(df.dropna(subset=list(keys)).groupBy(bucket).count().collect())
    skew_threshold = max(
        sum(bucket_sizes.values()) / (2 * num_partitions), _MIN_SKEWED_ROWS
    )
    skewed_buckets = [i for i, size in bucket_sizes.items() if size > skew_threshold]
    if not skewed_buckets:
        return usual(df)

    is_skewed = bucket.isin(skewed_buckets)
    # Size partitions by row count: a hot key's rows compress so well that AQE would coalesce them into one task.
    skew_partitions = min(
        num_partitions,
        math.ceil(sum(bucket_sizes[i] for i in skewed_buckets) / skew_threshold),
    )
    with temporary_settings(
        spark, {SHUFFLE_PARTITIONS: skew_partitions, _COALESCE_PARTITIONS: "false"}
    ):
        skewed_result = materialize(flooded(df.filter(is_skewed)))
    return usual(df.filter(~is_skewed)).unionByName(skewed_result)

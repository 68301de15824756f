"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tollbook.functions.fields import record_bytes

_TASKS_PER_GROUP = 512


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, keeping the original column names."""
    return [F.sum(name).alias(name) for name in names]


def latest_totals(*names: str) -> list[Column]:
    """Return the given columns from the latest running total; the first must be a monotonically increasing count."""
    return [F.max(struct(*names))[name].alias(name) for name in names]


def traffic_totals() -> list[Column]:
    """Return the ``requests`` and ``bytes_count`` aggregates for a group of records."""
    return [F.count("*").alias("requests"), F.sum(record_bytes()).alias("bytes_count")]


def task_group() -> Column:
    """Return a grouping key for merging sketches in two stages, so no single task has to read them all."""
    return floor(spark_partition_id() / _TASKS_PER_GROUP).alias("task_group")


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def most_frequent(prefix: str, value: str, count: Column) -> list[Column]:
    """Return ``<prefix>_value`` and ``<prefix>_count`` for the row with the highest count.

    Ties are broken by the smallest value. Rows with a null count are ignored.
    """
    top_row = _min_by_rank(-count, value)
    return [
        top_row["value"].alias(f"{prefix}_value"),
        (-top_row["rank"]).alias(f"{prefix}_count"),
    ]


def least_frequent(prefix: str, value: str, count: Column) -> list[Column]:
    """Like :func:`most_frequent`, but for the row with the lowest count."""
    bottom_row = _min_by_rank(count, value)
    return [
        bottom_row["value"].alias(f"{prefix}_value"),
        bottom_row["rank"].alias(f"{prefix}_count"),
    ]


def _min_by_rank(rank: Column, value: str) -> Column:
    return F.min(
        when(rank.isNotNull(), struct(rank.alias("rank"), col(value).alias("value")))
    )

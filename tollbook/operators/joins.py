"""Joins for skewed data, where a single key may account for a large share of all rows.

Salts are hashes of row values, so a retried task partitions its rows deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tollbook.operators.ordered import AggregateSpec
from tollbook.session import get_shuffle_partitions
from tollbook.sources.workspace import materialize

_SALT_BUCKETS_PER_TASK = 256
_BROADCAST_BYTES = 4 * 2**20
_HOT_KEYS = 4096


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, like a window aggregate but across many tasks.

    Each group is salted into one bucket per cluster core, and only the partial aggregates are combined.
    ``df`` is scanned twice, so it should be cheap to read.

    Args:
        keys: non-null grouping columns.
        salt_by: the column hashed to derive the salt; it should vary within a large group.
        aggregates: maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    """
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(fn(value).alias(name) for name, (fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: fn(name).over(group_window) for name, (fn, _) in aggregates.items()}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for joins against skewed data, adding a broadcast hint if it is small enough.

    A larger table uses a shuffle join, with a plan that lets adaptive query execution (AQE) split hot keys.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return broadcast(materialized) if size_bytes <= _BROADCAST_BYTES else materialized


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join against a lookup ``table`` without shuffling hot keys.

    A key is hot if it holds more than ``1 / _HOT_KEYS`` of the rows, so there are fewer than ``_HOT_KEYS`` hot keys
    at any scale. Their lookup rows are broadcast and the rest use a regular join. A table with at most ``_HOT_KEYS``
    rows is broadcast in full. Both sides are scanned several times, so they should be cheap to read.

    Args:
        table: a lookup table with one small row per ``key``.
        sizes: optional precomputed row ``count``, one row per ``key``; infrequent keys may be omitted.
    """
    if table.count() <= _HOT_KEYS:
        return df.join(broadcast(table), key, how)
    sizes = df.groupBy(key).count() if sizes is None else sizes
    hot_sizes = sizes.filter(
        col("count") > sizes.agg(F.sum("count") / _HOT_KEYS).scalar()
    )
    hot_keys = broadcast(materialize(hot_sizes.select(col(key).alias("_hot"))))
    on = col(key).eqNullSafe(col("_hot"))
    hot_joined = df.join(hot_keys, on, "left_semi").join(
        broadcast(table.join(hot_keys, on, "left_semi")), key, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, on, "left_anti").join(table, key, how)
    )


class SaltedJoinSide:
    """One side of a many-to-many inner join, salted to spread a hot key's matches across many tasks.

    A key with more than ``tile_rows`` rows is split into salt buckets, and only the other side's rows for that
    key are replicated to each bucket. AQE cannot do this because it detects skew from a join's input, not its
    output. The input is scanned three times, so it should be cheap to read. Caching the ``rows`` attribute lets
    several joins reuse one shuffle.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], tile_rows: int):
        bucket_counts = df.groupBy(*keys).agg(
            ceil(count("*") / tile_rows).alias("_tiles")
        )
        self._keys = list(keys)
        self._crowded = prepare_lookup_table(bucket_counts.filter(col("_tiles") > 1))
        self._tasks = max(
            get_shuffle_partitions(df.sparkSession),
            df.count() // (tile_rows * _SALT_BUCKETS_PER_TASK),
        )
        salt = pmod(xxhash64(*df.columns), _salt_bucket_count())
        self.rows = self._spread(df, salt).sortWithinPartitions(*keys, "_tile")

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with ``other``, whose columns come first in the result."""
        replicated = self._spread(
            other, explode(sequence(lit(0), _salt_bucket_count() - 1))
        )
        return replicated.join(self.rows.hint("merge"), [*self._keys, "_tile"]).drop(
            "_tile"
        )

    def _spread(self, df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(self._crowded, self._keys, "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )
        return salted.repartition(self._tasks, *self._keys, "_tile")


def _salt_bucket_count() -> Column:
    return coalesce("_tiles", lit(1))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, salting ``right`` with :class:`SaltedJoinSide`."""
    return SaltedJoinSide(right, keys, tile_rows).join(left)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``.

    The distinct keys are materialized first so that Spark knows their size. A small key set is broadcast,
    which avoids shuffling ``left``; otherwise the join plan lets AQE split hot keys.
    """
    if left.isEmpty():
        return left
    return left.join(
        materialize(right.select(*keys).distinct()), list(keys), "left_semi"
    ).select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` do not occur in ``right``, which must have unique keys.

    Catalyst pushes an anti join below the aggregation that produced ``left``, where the data is still
    skewed. An outer join followed by a filter gives the same result and is not pushed down.
    """
    right_keys = right.select(*keys, lit(True).alias("_known"))
    return (
        left.join(right_keys, list(keys), "left")
        .filter(isnull("_known"))
        .select(*left.columns)
    )

"""Ordered window calculations that never sort all of a key's rows in a single task.

A plain window partitioned by address sends a gateway's traffic, a third of the log, to one task. Here each
key's rows are split into *blocks*, contiguous ranges of the sort order. Blocks are processed in parallel,
and only one or two rows per block pass through a window over the whole key.

If a key has at most one row per second, hours or days work as blocks. Finer-grained data needs data-dependent
boundaries, since a traffic spike can put a third of the log into one minute: see :func:`with_quantile_blocks`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tollbook.functions.aggregates import zero_if_null
from tollbook.functions.clock import HOUR, time_bucket_index
from tollbook.sources.workspace import materialize

AggregateSpec = tuple[Callable[[str], Column], Column]

_BLOCKS_PER_CORE = 4
# Keeps each task's quantile summary to a few hundred kilobytes.
_MAX_BLOCKS = 4096


def with_quantile_blocks(df: DataFrame, position: Column) -> DataFrame:
    """Add a ``block`` number that is non-decreasing in ``position``, giving blocks of roughly equal size.

    The boundaries are approximate quantiles, a few per core, and cost one extra pass over that column.

    Args:
        position: a numeric column that is never null or NaN.
    """
    num_blocks = min(
        _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, _MAX_BLOCKS
    )
    positioned = df.withColumn("_position", position.cast("double"))
    quantiles = positioned.approxQuantile(
        "_position", [i / num_blocks for i in range(1, num_blocks)], 0.5 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="block"
    ).transform(positioned)
    return bucketed.select(*df.columns, col("block").cast("int"))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add running sums, minima or maxima per key, up to and including the current row.

    ``df`` is scanned twice, so it should be cheap to read: materialized, or the direct output of a shuffle.

    Args:
        block: a value that is non-decreasing along ``order_by``.
        aggregates: maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    """
    inputs = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )
    partials = inputs.groupBy(*keys, "_block").agg(
        *(fn(name).alias(name) for name, (fn, _) in aggregates.items())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = partials.withColumns(
        {name: fn(name).over(preceding_blocks) for name, (fn, _) in aggregates.items()}
    )

    # Prepend the aggregate of all preceding blocks to each block as an extra row, which avoids a join.
    combined = inputs.unionByName(
        prefixes.withColumn("_carried", lit(True)), allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_last("_carried"), *order_by
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregated = combined.withColumns(
        {name: fn(name).over(running_window) for name, (fn, _) in aggregates.items()}
    )
    return aggregated.filter(isnull("_carried")).drop("_block", "_carried")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], **aggregates: AggregateSpec
) -> DataFrame:
    """Add ``place``, the 1-based row number in the total order ``order_by``, and any running ``aggregates``.

    The blocks are range partitions of the full sort key, so even many ties in its first column are
    split up. They are materialized because resampling would produce different boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    one = lit(1).cast("bigint")
    return with_running_aggregates(
        partitioned, [], col("_range"), order_by, place=(F.sum, one), **aggregates
    ).drop("_range")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    **source_cols: str,
) -> DataFrame:
    """Add values from each key's previous row in the total order ``order_by``, or null for its first row.

    Args:
        block: a value that is non-decreasing along ``order_by``.
        source_cols: maps each new column to the column to lag.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    boundary_flags = {
        "_first": lag(lit(1)).over(block_window).isNull(),
        "_last": lead(lit(1)).over(block_window).isNull(),
    }
    lag_cols = {
        name: lag(source).over(block_window) for name, source in source_cols.items()
    }
    flagged = df.withColumn("_block", block).withColumns({**boundary_flags, **lag_cols})

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    first_rows = (
        flagged.filter(col("_first") | col("_last"))
        .withColumns(
            {name: lag(source).over(key_window) for name, source in source_cols.items()}
        )
        .filter("_first")
    )
    return (
        flagged.filter(~col("_first"))
        .unionByName(first_rows)
        .drop("_block", *boundary_flags)
    )


def with_overlapping_blocks(
    df: DataFrame, block_seconds: int, reach: Column | int
) -> DataFrame:
    """Assign each row to the ``block`` of length ``block_seconds`` that contains its ``epoch_second``.

    If ``epoch_second + reach`` falls in an adjacent block, the row is also replicated there with ``borrowed``
    set to true, so a window over one block sees every row it needs. ``abs(reach)`` must not exceed
    ``block_seconds``.
    """
    row_block = time_bucket_index("epoch_second", block_seconds)
    offset_block = time_bucket_index(col("epoch_second") + reach, block_seconds)
    blocks = when(row_block == offset_block, array(row_block)).otherwise(
        array(row_block, offset_block)
    )
    return df.withColumn("block", explode(blocks)).withColumn(
        "borrowed", col("block") != row_block
    )


def with_sliding_sums(
    df: DataFrame, keys: Sequence[str], ahead: bool = False, **windows: tuple[str, int]
) -> DataFrame:
    """Add sums over sliding time windows that end at each row's second, or start there if ``ahead`` is set.

    Args:
        df: at most one row per key and ``epoch_second``, which bounds the size of a block.
        windows: maps each new column to the column to sum and the window length in seconds.
    """
    overlap = max(length for _, length in windows.values()) - 1
    blocks = with_overlapping_blocks(
        df, max(6 * HOUR, overlap), -overlap if ahead else overlap
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(
        (desc if ahead else asc)("epoch_second")
    )

    def running_total(source: str, offset: int) -> Column:
        return zero_if_null(
            F.sum(source).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    # Spark recomputes a sliding frame for every row; subtracting two running totals takes linear time.
    totals = {
        name: running_total(source, 0) - running_total(source, -length)
        for name, (source, length) in windows.items()
    }
    return blocks.withColumns(totals).filter(~col("borrowed")).drop("block", "borrowed")

"""Approximate heavy hitters per field, computed with fixed-size frequent-items sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, lit

from tollbook.functions.aggregates import sum_columns, task_group
from tollbook.operators.parse import parse_lines
from tollbook.sources.tables import read_table

# The error of a frequent-items sketch is at most 3.5 / num_counters of the total record count.
_COUNTERS_PER_SHARE = 16


def find_heavy_hitters(
    records: DataFrame, columns: Sequence[str], one_in_n: int = 1000
) -> DataFrame:
    """Return ``(field_name, field_value, approx_requests)`` for values in at least ``1 / one_in_n`` of the records.

    The count error is below a quarter of that threshold, so every qualifying value is reported and values
    at half the threshold or less never are. Each task builds one sketch per column.
    """
    num_counters = lit(_COUNTERS_PER_SHARE * one_in_n)
    partial_sketches = records.groupBy(task_group()).agg(
        count("*").alias("total"),
        *(
            call_function("approx_top_k_accumulate", name, num_counters).alias(name)
            for name in columns
        ),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in_n))
    return (
        partial_sketches.unpivot("total", list(columns), "field_name", "sketch")
        .groupBy("field_name")
        .agg(
            *sum_columns("total"),
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
        .select("field_name", "total", inline(top_items))
        .filter(4 * one_in_n * col("count") >= 3 * col("total"))
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("approx_requests"),
        )
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent client IPs and URLs in ``log_lines`` without counting every distinct value."""
    return find_heavy_hitters(
        parse_lines(read_table(spark, data_dir, "log_lines")), ["client_ip", "url"]
    )

"""Traffic by request and response type, and response size outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    grouping_id,
    lag,
    lit,
    row_number,
    upper,
    when,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import zero_if_null, sum_columns, traffic_totals
from tollbook.operators.joins import skew_join
from tollbook.operators.percentiles import exact_percentiles
from tollbook.operators.records import with_computed_once
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def build_response_cube(records: DataFrame) -> DataFrame:
    """Build a cube of requests, distinct clients and bytes by method, status class and media type.

    A null dimension marks a subtotal. Records are pre-aggregated by client, and only a client's first row in
    each subtotal is counted. This makes the distinct counts additive, so the cube needs no client-level rows.
    """
    unknown = lit("unknown")
    dimensions = {
        "http_method": coalesce(upper("http_method"), unknown),
        "status_class": coalesce(
            concat(floor(fields.status() / 100), lit("xx")), unknown
        ),
        "media_type": fields.media_type(),
    }
    first_row_flags = _first_client_row_flags(*dimensions)
    partial_client_counts = array(
        *(count(when(col(flag), col("client_ip"))) for flag in first_row_flags)
    )
    client_count = zero_if_null(F.sum(col("clients")[grouping_id()]))
    return (
        records.withColumns(dimensions)
        .groupBy(*dimensions, "client_ip")
        .agg(*traffic_totals())
        .withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(
            *sum_columns("requests", "bytes_count"),
            partial_client_counts.alias("clients"),
        )
        .cube(*dimensions)
        .agg(
            *sum_columns("requests"),
            client_count.alias("client_count"),
            *sum_columns("bytes_count"),
        )
    )


def _first_client_row_flags(
    method_col: str, status_col: str, media_col: str
) -> dict[str, Column]:
    """Build flags marking a client's first row per group for all eight grouping sets, in ``grouping_id`` order.

    Even a high-volume client has at most one row per combination of the three columns.
    """
    client_window = Window.partitionBy("client_ip")
    by_method = client_window.orderBy(method_col, status_col)
    by_status = client_window.orderBy(status_col, media_col)
    by_media = client_window.orderBy(media_col, method_col)
    return {
        "first_of_combination": lit(True),
        "first_of_method_and_status": _differs_from_previous(method_col, by_method)
        | _differs_from_previous(status_col, by_method),
        "first_of_method_and_media": _differs_from_previous(media_col, by_media)
        | _differs_from_previous(method_col, by_media),
        "first_of_method": _differs_from_previous(method_col, by_method),
        "first_of_status_and_media": _differs_from_previous(status_col, by_status)
        | _differs_from_previous(media_col, by_status),
        "first_of_status": _differs_from_previous(status_col, by_status),
        "first_of_media": _differs_from_previous(media_col, by_media),
        "first_of_all": row_number().over(by_method) == 1,
    }


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    return ~lag(column).over(window).eqNullSafe(col(column))


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, clients and bytes by method, status class and media type, with all subtotals."""
    return build_response_cube(read_table(spark, data_dir, "log_entries"))


def find_oversized_responses(records: DataFrame) -> DataFrame:
    """Find records whose response size exceeds the exact 99th percentile for their media type."""
    with_media_type = with_computed_once(records, "media_type", fields.media_type())
    size_counts = materialize(
        with_media_type.groupBy("media_type", "response_size").count()
    )
    thresholds = materialize(
        exact_percentiles(
            size_counts, ["media_type"], "response_size", col("count"), size_p99=99
        )
    )
    type_counts = size_counts.groupBy("media_type").agg(*sum_columns("count"))
    with_thresholds = skew_join(
        with_media_type, thresholds, "media_type", sizes=type_counts
    )
    oversized = with_thresholds.filter(col("response_size") > col("size_p99"))
    return oversized.select(
        "ts", "client_ip", "url", "media_type", "response_size", "size_p99"
    )


def oversized_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report responses that are unusually large for their media type."""
    return find_oversized_responses(read_table(spark, data_dir, "log_entries"))

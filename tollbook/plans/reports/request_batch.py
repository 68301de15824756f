"""Batch processing of analysis requests in one job, each with its own input files and metrics."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tollbook.functions.aggregates import zero_if_null, sum_columns
from tollbook.operators.joins import salted_join
from tollbook.operators.metrics import (
    METRIC_FIELDS,
    OPERATIONS,
    merge_counts,
    compute_metrics,
    aggregate_counts,
)
from tollbook.operators.parse import classify_lines
from tollbook.plans.reports.file_report import RESULT_TYPE, flatten_result
from tollbook.sources.log_files import read_archive_lines
from tollbook.sources.storage import escape_glob
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize, resolve_output_folder

_COUNT_ROWS_PER_SALT_BUCKET = 20_000


def process_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return one response ``(request_id, status_code, message, operations, result)`` for each request.

    The status is 400 for a missing or unknown operation or no input, else 500 if a file is missing or
    cannot be decompressed, else 200. A failed request has an empty result and does not affect the others.

    Each requested file is decompressed and parsed once, however many requests reference it. Each request then
    sums only the kinds of per-file counts it needs, weighted by how often it lists each file. Requests for the
    same files and metrics are deduplicated, so their result is computed once.
    """
    requested_ops = col("operations")
    known_ops = array_intersect(lit(list(OPERATIONS)), requested_ops)
    all_ops_known = size(known_ops) == size(array_distinct(requested_ops))
    is_valid = coalesce(
        (size("input_paths") > 0) & (size(requested_ops) > 0) & all_ops_known,
        lit(False),
    )
    dedup_keys = ["input_paths", "operations"]
    requests = requests.select(
        "request_id", sort_array("input_paths"), known_ops, is_valid
    ).toDF("asked_as", *dedup_keys, "sound")
    unique_requests = (
        requests.filter("sound")
        .groupBy(dedup_keys)
        .agg(F.min("asked_as").alias("request_id"))
    )
    request_files = (
        unique_requests.select(
            "request_id", "operations", explode("input_paths").alias("file_path")
        )
        .groupBy("request_id", "operations", "file_path")
        .agg(count("*").alias("times"))
    )
    request_files = materialize(request_files)
    file_counts = materialize(
        _aggregate_file_counts(files, request_files.select("file_path"))
    )

    outcomes = _compute_request_outcomes(request_files, files, file_counts)
    metrics = _compute_frequency_metrics(
        request_files, file_counts.filter(~col("unreadable"))
    )
    results = unique_requests.join(outcomes, "request_id").join(
        metrics, "request_id", "left"
    )
    return _build_responses(
        requests.join(results, dedup_keys, "left").withColumn(
            "request_id", col("asked_as")
        )
    )


def analyze_request_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all analysis requests, write a JSON response for each, and return their statuses and metrics.

    Each batch needs its own ``output_dir``, because existing responses are never overwritten.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'request_batch')}/responses"
    requests, files = (
        read_table(spark, data_dir, name) for name in ("analysis_requests", "log_files")
    )
    process_requests(requests, files).write.json(path, ignoreNullFields=True)
    schema = f"request_id bigint, status_code int, result {RESULT_TYPE}"
    return flatten_result(spark.read.json(escape_glob(path), schema))


def _has_any_operation(*operations: str) -> Column:
    return arrays_overlap("operations", lit(list(operations)))


def _aggregate_file_counts(files: DataFrame, requested_paths: DataFrame) -> DataFrame:
    lines = classify_lines(
        read_archive_lines(files, only=requested_paths, mark_unreadable=True)
    )
    valid_or_unreadable = lines.withColumn("unreadable", isnull("line")).filter(
        isnull("reason") | col("unreadable")
    )
    return aggregate_counts(valid_or_unreadable, ["file_path", "unreadable"])


def _compute_request_outcomes(
    request_files: DataFrame, files: DataFrame, file_counts: DataFrame
) -> DataFrame:
    """Return each request's total bytes and its first missing or unreadable path in sort order, if any."""
    file_stats = (
        file_counts.filter(isnull("epoch_second"))
        .groupBy("file_path")
        .agg(bool_or("unreadable").alias("unreadable"), *sum_columns("bytes_count"))
    )
    existing_files = (
        files.select("file_path")
        .join(file_stats, "file_path", "left")
        .fillna(False, "unreadable")
    )
    bad_path = when(
        coalesce("unreadable", lit(True)), coalesce("file_path", lit("(null)"))
    )
    return (
        request_files.join(existing_files, "file_path", "left")
        .groupBy("request_id")
        .agg(
            F.min(bad_path).alias("bad_path"),
            F.sum(col("times") * col("bytes_count")).alias("bytes_count"),
        )
    )


def _compute_frequency_metrics(
    request_files: DataFrame, file_counts: DataFrame
) -> DataFrame:
    kinds = array(
        when(_has_any_operation("mfip", "lfip"), "client"),
        when(_has_any_operation("eps"), "second"),
    )
    required_kinds = request_files.select(
        "request_id", "file_path", "times", explode(array_compact(kinds)).alias("kind")
    )
    counts_by_kind = file_counts.withColumn(
        "kind", when(isnull("epoch_second"), "client").otherwise("second")
    )
    joined = salted_join(
        required_kinds,
        counts_by_kind,
        ["file_path", "kind"],
        _COUNT_ROWS_PER_SALT_BUCKET,
    )
    weighted_counts = joined.withColumn("requests", col("requests") * col("times"))
    return compute_metrics(
        merge_counts(weighted_counts, ["request_id"]),
        ["request_id"],
        ["mfip", "lfip", "eps"],
    )


def _build_responses(results: DataFrame) -> DataFrame:
    is_invalid = ~col("sound")
    has_bad_path = col("bad_path").isNotNull()
    status = (
        when(is_invalid, HTTPStatus.BAD_REQUEST.value)
        .when(has_bad_path, HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(HTTPStatus.OK.value)
    )
    message = (
        when(
            is_invalid,
            f"Give at least one input path, and operations from {', '.join(OPERATIONS)}.",
        )
        .when(has_bad_path, concat(lit("Missing or unreadable log file: "), "bad_path"))
        .otherwise("Analysis completed.")
    )

    def build_metric_struct(name: str) -> Column:
        values = {field: col(f"{name}_{field}") for field in METRIC_FIELDS[name]}
        if name in ("eps", "bytes"):
            values = {field: zero_if_null(value) for field, value in values.items()}
        metric_struct = struct(*(value.alias(field) for field, value in values.items()))
        return when(
            ~is_invalid & ~has_bad_path & _has_any_operation(name), metric_struct
        ).alias(name.upper())

    return results.select(
        "request_id",
        status.alias("status_code"),
        message.alias("message"),
        when(is_invalid, array()).otherwise(col("operations")).alias("operations"),
        struct(*map(build_metric_struct, OPERATIONS)).alias("result"),
    )

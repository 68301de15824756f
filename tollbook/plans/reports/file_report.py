"""The main job: read log files and write a single JSON report.

A report is always written, even on failure, so that downstream consumers can see the outcome::

    {"status_code": 200, "message": "...", "processing_time": "0:00:04.210933",
     "operations": ["mfip", "bytes"],
     "result": {"MFIP": {"value": "10.0.0.7", "count": 120}, "BYTES": {"count": 991042}}}
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from http import HTTPStatus
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, when

from tollbook.operators.metrics import (
    METRIC_FIELDS,
    OPERATIONS,
    analyze,
    validate_operations,
    compute_metrics,
    aggregate_counts,
)
from tollbook.operators.parse import classify_lines, parse_lines, reject_lines
from tollbook.sources.log_files import Paths, read_lines
from tollbook.sources.storage import StoragePath

_log = logging.getLogger(__name__)

_EMPTY_METRICS = {
    "requests": 0,
    "eps_max": 0,
    "eps_mean": 0.0,
    "eps_min": 0,
    "bytes_count": 0,
}


def _struct_ddl(fields: Mapping[str, str]) -> str:
    return "struct<{}>".format(
        ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    )


RESULT_TYPE = _struct_ddl(
    {name.upper(): _struct_ddl(fields) for name, fields in METRIC_FIELDS.items()}
)


@dataclass(frozen=True)
class Report:
    """The outcome of one run: status 200 for success, 400 for a bad request, or 500 for any other failure."""

    status_code: int
    message: str
    processing_time: str
    operations: list[str]
    result: dict[str, dict[str, Any]]

    @classmethod
    def of_metrics(
        cls,
        metrics: Mapping[str, Any],
        operations: Sequence[str],
        start_time: float,
        note: str = "",
    ) -> Report:
        """Build a success report from one row of metrics. A metric without a value becomes ``{}``."""
        result = {name.upper(): {} for name in operations}
        for name in operations:
            for field in METRIC_FIELDS[name]:
                if (value := metrics.get(f"{name}_{field}")) is not None:
                    result[name.upper()][field] = value
        message = f"Analyzed {metrics['requests']} records. {note}".strip()
        return cls(
            HTTPStatus.OK.value,
            message,
            _format_elapsed(start_time),
            list(operations),
            result,
        )

    @classmethod
    def of_failure(
        cls,
        status: HTTPStatus,
        error: Exception,
        operations: Sequence[str],
        start_time: float,
    ) -> Report:
        """Build a failure report with the error message and an empty result."""
        return cls(
            status.value,
            _format_error(error),
            _format_elapsed(start_time),
            list(operations),
            {},
        )

    @property
    def succeeded(self) -> bool:
        return self.status_code == HTTPStatus.OK

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the report as a single JSON file, overwriting any existing file."""
        StoragePath(spark, path).write_text(json.dumps(asdict(self), indent=4) + "\n")


def analyze_paths(
    spark: SparkSession, paths: Paths, operations: Iterable[str] = OPERATIONS
) -> DataFrame:
    """Compute the selected metrics over plain and gzip log files as one row. Errors are raised, not reported."""
    return analyze(parse_lines(read_lines(spark, paths)), operations)


def run_report(
    spark: SparkSession,
    paths: Paths,
    output: str,
    operations: Iterable[str] = OPERATIONS,
    quarantine: str | None = None,
) -> Report:
    """Analyze log files and write the JSON report to ``output``, even if the analysis fails.

    Malformed lines are skipped. They are counted by reason in the same pass as the metrics, and the
    counts are logged and included in the report's message.

    Args:
        quarantine: a new directory to write malformed lines to, at the cost of a second pass. If it
            already exists, the run fails as a bad request before any logs are read.
    """
    report = _compute_report(spark, paths, operations, quarantine)
    report.write(spark, output)
    _log.info("Wrote the report, with status %d, to %s", report.status_code, output)
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report's metrics as one row; missing metrics are null."""
    report = from_json(
        lit(StoragePath(spark, path).read_text()), f"result {RESULT_TYPE}"
    )
    return flatten_result(spark.range(1).select(report["result"].alias("result")))


def read_report_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report's metrics as rows of ``(metric, field_name, text_value, number_value)``."""
    field_structs = [
        struct(
            lit(name.upper()).alias("metric"),
            lit(field).alias("field_name"),
            when(
                lit(data_type == "string"), col(f"{name}_{field}").cast("string")
            ).alias("text_value"),
            when(
                lit(data_type != "string"), col(f"{name}_{field}").cast("double")
            ).alias("number_value"),
        )
        for name, fields in METRIC_FIELDS.items()
        for field, data_type in fields.items()
    ]
    unpivoted = read_report(spark, path).select(inline(array(*field_structs)))
    return unpivoted.dropna("all", subset=["text_value", "number_value"])


def flatten_result(reports: DataFrame) -> DataFrame:
    """Flatten the nested ``result`` column into one column per metric field."""
    flat_columns = {
        f"{name}_{field}": col("result")[name.upper()][field]
        for name, fields in METRIC_FIELDS.items()
        for field in fields
    }
    return reports.withColumns(flat_columns).drop("result")


def _compute_report(
    spark: SparkSession, paths: Paths, operations: Iterable[str], quarantine: str | None
) -> Report:
    start_time = time.monotonic()
    try:
        operations = validate_operations(operations)
        if not paths:
            raise ValueError("No input path was given.")
        if quarantine and StoragePath(spark, quarantine).exists():
            raise ValueError(
                f"The quarantine {quarantine} exists already; name a new folder."
            )
    except ValueError as error:
        _log.error("%s", error)
        return Report.of_failure(HTTPStatus.BAD_REQUEST, error, [], start_time)

    try:
        _log.info("Computing %s", ", ".join(operations))
        lines = read_lines(spark, paths)
        # Rejected lines get timestamp 0 and are grouped by reason, so at most five rows are collected.
        counts = aggregate_counts(
            classify_lines(lines).fillna(0, "ts"), ["reason"], operations
        )
        rows = compute_metrics(
            counts, ["reason"], operations, totals=["requests"]
        ).collect()
        if quarantine:
            reject_lines(lines).write.parquet(str(quarantine))
    except Exception as error:
        _log.exception("The analysis failed")
        return Report.of_failure(
            HTTPStatus.INTERNAL_SERVER_ERROR, error, operations, start_time
        )

    by_reason = {row["reason"]: row.asDict() for row in rows}
    metrics = by_reason.pop(None, _EMPTY_METRICS)
    skipped = ", ".join(
        f"{row['requests']} {reason}" for reason, row in sorted(by_reason.items())
    )
    note = f"Skipped malformed lines: {skipped}." if skipped else ""
    if note:
        _log.warning(note)
    return Report.of_metrics(metrics, operations, start_time, note)


def _format_error(error: Exception) -> str:
    """Return the messages of an error and its causes, without Spark's stack traces."""
    messages = re.findall(r"(?:Exception|Error): (.+)", str(error))
    return "; ".join(dict.fromkeys(messages)) or str(error)


def _format_elapsed(start_time: float) -> str:
    return str(dt.timedelta(seconds=time.monotonic() - start_time))

"""Tollbook: analysis of web-proxy access logs on Apache Spark."""

import sys

from pyspark import cloudpickle

from tollbook.operators.metrics import OPERATIONS, analyze
from tollbook.operators.parse import classify_lines, parse_lines, reject_lines
from tollbook.plans.reports.file_report import Report, analyze_paths, run_report
from tollbook.sources.log_files import file_lines, list_files, read_lines

__all__ = [
    "OPERATIONS",
    "Report",
    "analyze",
    "analyze_paths",
    "classify_lines",
    "file_lines",
    "list_files",
    "parse_lines",
    "read_lines",
    "reject_lines",
    "run_report",
]

# Pickle by value the few functions that run in Python workers, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

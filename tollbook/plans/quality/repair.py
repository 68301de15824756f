"""Recovery of records from rejected lines that can be repaired unambiguously.

Repairs only normalize formatting. Lines that lack a valid value, such as truncated lines or those with
a size of ``-`` or ``12.5``, stay rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    unix_micros,
    when,
)

from tollbook.operators.parse import FIELDS, parse_lines, reject_lines
from tollbook.operators.records import with_computed_once
from tollbook.sources.tables import read_table

_ISO_TIME_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d))(?=\s)"
)
_GROUPED_DIGITS_PATTERN = r"[1-9]\d{0,2}(?:,\d{3}){1,6}"


def _normalize_spaces(line: Column) -> Column:
    return regexp_replace(line, r"\p{Zs}", " ")


def _replace_decimal_comma(line: Column) -> Column:
    return regexp_replace(line, r"\A(\s*\d{4,}),(?=\d+\s)", "$1.")


def _convert_iso_time_to_epoch(line: Column) -> Column:
    micros = unix_micros(
        regexp_substr(line, lit(_ISO_TIME_PATTERN)).try_cast("timestamp")
    )
    seconds = (micros.cast("decimal(20)") / 1_000_000).cast("string")
    return coalesce(regexp_replace(line, _ISO_TIME_PATTERN, seconds), line)


def _strip_thousands_separators(line: Column) -> Column:
    for name in ("header_size", "response_size"):
        pattern = rf"\A(?<before>\s*(?:\S+\s+){{{FIELDS.index(name)}}})({_GROUPED_DIGITS_PATTERN})(?=\s)"
        digits = replace(regexp_extract(line, pattern, 2), lit(","))
        line = regexp_replace(line, pattern, concat(lit("${before}"), digits))
    return line


# Maps each fault to its repair function. Repairs are applied in this order.
_REPAIRS = {
    "odd_space": _normalize_spaces,
    "decimal_comma": _replace_decimal_comma,
    "iso_time": _convert_iso_time_to_epoch,
    "grouped_digits": _strip_thousands_separators,
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return rejected rows that parse after repair, with the repaired ``line``, its ``faults`` and the ten fields."""
    rows = reject_lines(lines).select(
        *lines.columns, lit(None).cast("string").alias("faults")
    )
    for fault, repair in _REPAIRS.items():
        updated_faults = when(
            col("mended") != col("line"), concat_ws(",", "faults", lit(fault))
        )
        rows = with_computed_once(rows, "mended", repair(col("line")))
        rows = rows.withColumns(
            {"faults": coalesce(updated_faults, "faults"), "line": col("mended")}
        ).drop("mended")
    return parse_lines(rows)


def repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected lines with Unicode spaces, ISO times, decimal commas or thousands separators."""
    return repair_lines(read_table(spark, data_dir, "log_lines")).select(
        "line_id", "proxy", "faults", *FIELDS
    )

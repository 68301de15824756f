"""Derived columns that jobs add to typed records before grouping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tollbook.functions import fields
from tollbook.functions.clock import to_utc_date, is_in_date_range


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter that uses it, but does not push
    filters through a generator. Exploding a one-element array preserves the rows and stays in codegen.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Keep records from the years 1970 to 9999, adding ``epoch_second`` and ``log_day``."""
    second = fields.epoch_second()
    return records.filter(is_in_date_range(col("ts"))).withColumns(
        {"epoch_second": second, "log_day": to_utc_date(second)}
    )


def with_host(records: DataFrame) -> DataFrame:
    """Add ``host``, which is null if the URL has no host."""
    return with_computed_once(records, "host", fields.host())


def filter_records_with_host(records: DataFrame) -> DataFrame:
    """Keep records whose URL has a host, adding it as ``host``."""
    return with_host(records).filter(col("host").isNotNull())

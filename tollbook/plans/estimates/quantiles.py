"""Approximate percentiles of response sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, percentile_approx

from tollbook.functions import fields
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table

_PERCENTS = (50, 95, 99)
# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 1000


def estimate_size_percentiles(records: DataFrame) -> DataFrame:
    """Return the exact count, exact maximum and approximate percentiles of response size per day and media type."""
    estimates = percentile_approx(
        "response_size", [percent / 100 for percent in _PERCENTS], _ACCURACY
    )
    min_size = F.min("response_size")
    max_size = F.max("response_size")
    # Clamp the estimates: the sketch stores doubles, so sizes above 2**53 could fall outside the true range.
    percentiles = [
        least(greatest(estimates[index], min_size), max_size).alias(f"size_p{percent}")
        for index, percent in enumerate(_PERCENTS)
    ]
    grouped = filter_dated_records(records).groupBy(
        "log_day", fields.media_type().alias("media_type")
    )
    return grouped.agg(
        count("*").alias("requests"), *percentiles, max_size.alias("size_max")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day and media type."""
    return estimate_size_percentiles(read_table(spark, data_dir, "log_entries"))

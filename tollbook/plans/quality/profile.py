"""Data profiling for the string columns of typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tollbook.functions.aggregates import least_frequent, most_frequent
from tollbook.functions.fields import MISSING_VALUE
from tollbook.sources.tables import read_table


def profile_text_fields(records: DataFrame) -> DataFrame:
    """Profile each string column: null and ``-`` counts, and cardinality and frequency extremes of other values."""
    string_columns = [
        name for name, data_type in records.dtypes if data_type == "string"
    ]
    value, row_count = col("value"), col("count")
    non_missing_count = when(value != MISSING_VALUE, row_count)
    profiles = (
        records.unpivot([], string_columns, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .groupBy("field_name")
        .agg(
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(when(value == MISSING_VALUE, row_count)).alias("dash_rows"),
            count(non_missing_count).alias("distinct_values"),
            *most_frequent("most", "value", non_missing_count),
            *least_frequent("least", "value", non_missing_count),
        )
    )
    all_fields = records.sparkSession.range(1).select(
        explode(lit(string_columns)).alias("field_name")
    )
    return all_fields.join(profiles, "field_name", "left").fillna(
        0, ["null_rows", "dash_rows", "distinct_values"]
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, cardinality, and the most and least frequent value of each text field."""
    return profile_text_fields(read_table(spark, data_dir, "log_entries"))

"""Impact of duplicate (resent or replayed) lines on the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lit,
    nullif,
    regexp_extract,
    row_number,
    sha2,
    struct,
    unhex,
)

from tollbook.functions import fields
from tollbook.operators.floods import route_skewed_keys
from tollbook.operators.metrics import compute_metrics
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import with_computed_once
from tollbook.sources.tables import read_table

_DEDUP_MODES = ("all", "line_id", "text")
# Captures the integer part of a line's timestamp. It only affects how lines are shuffled, not the results.
_TIMESTAMP_PATTERN = r"\A\s*+([+-]?+[0-9]++)(?:\.[0-9]*+)?+[eE\s]"


def compare_deduplicated_metrics(lines: DataFrame) -> DataFrame:
    """Compute the metrics over ``all`` rows, deduplicated by ``line_id``, and deduplicated by ``text`` per proxy.

    Each line is parsed once, and duplicate text is identified by its SHA-256 digest. Each record gets a
    weight per deduplication mode, so the three reports are aggregated together.
    """
    stamped = with_computed_once(
        lines, "stamp", nullif(regexp_extract("line", _TIMESTAMP_PATTERN, 1), lit(""))
    )
    records = route_skewed_keys(
        stamped, ["stamp"], usual=_mark_duplicates, flooded=_aggregate_duplicates
    )
    weighted_totals = [
        struct(
            lit(mode).alias("basis"),
            F.sum(mode).alias("requests"),
            F.sum(col(mode) * col("bytes")).alias("bytes_count"),
        )
        for mode in _DEDUP_MODES
    ]
    counts = (
        records.groupingSets(
            [["client_ip"], ["epoch_second"]], "client_ip", "epoch_second"
        )
        .agg(array(*weighted_totals).alias("weighted"))
        .select("client_ip", "epoch_second", inline("weighted"))
    )
    modes = lines.sparkSession.range(1).select(
        explode(lit(list(_DEDUP_MODES))).alias("basis")
    )
    reports = modes.join(
        compute_metrics(counts, ["basis"], totals=["requests"]), "basis", "left"
    )
    return reports.fillna(
        0, ["requests", "eps_max", "eps_mean", "eps_min", "bytes_count"]
    )


def _parse_and_hash_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).select(
        "line_id",
        "proxy",
        unhex(sha2("line", 256)).alias("digest"),
        "client_ip",
        fields.epoch_second().alias("epoch_second"),
        fields.record_bytes().alias("bytes"),
    )


def _mark_duplicates(lines: DataFrame) -> DataFrame:
    """Give duplicates weight 0. They share an epoch second, so the window and per-second counts need one shuffle."""
    text_window = Window.partitionBy("epoch_second", "digest", "proxy").orderBy(
        asc_nulls_first("line_id")
    )
    is_resent = lag("line_id").over(text_window).eqNullSafe(col("line_id"))
    is_first = row_number().over(text_window) == 1
    weights = {
        "all": lit(1),
        "line_id": (~is_resent).cast("int"),
        "text": is_first.cast("int"),
    }
    return (
        _parse_and_hash_lines(lines)
        .repartition("epoch_second")
        .withColumns(weights)
        .drop("proxy", "digest")
    )


def _aggregate_duplicates(lines: DataFrame) -> DataFrame:
    """Aggregate duplicates into one row. Takes two shuffles, but spreads a skewed second or text across all tasks."""
    deduplicated = (
        _parse_and_hash_lines(lines)
        .groupBy("proxy", "digest", "client_ip", "epoch_second", "bytes")
        .agg(
            count("*").alias("all"),
            count_distinct("line_id").alias("line_id"),
            lit(1).alias("text"),
        )
    )
    return deduplicated.drop("proxy", "digest")


def deduplicated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics of ``log_lines`` with all rows, without resent rows, and without replayed lines."""
    return compare_deduplicated_metrics(read_table(spark, data_dir, "log_lines"))

"""Sessionization: split each key's activity wherever it is inactive for more than ``gap`` seconds.

All spans that start in the same ``gap``-second slot belong to one session, so they are pre-aggregated
with an ordinary group-by. The subsequent window sees one row per slot (48 per day for a 30-minute
gap), regardless of how many requests the key made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import MINUTE, time_bucket_index
from tollbook.functions.fields import record_bytes

SESSION_GAP = 30 * MINUTE


def to_spans(records: DataFrame) -> DataFrame:
    """Convert dated records to single-request spans.

    Adds ``start_second``, ``end_second``, ``requests`` and ``bytes_count``.
    """
    second = col("epoch_second")
    one = lit(1).cast("bigint")
    return records.withColumns(
        {
            "start_second": second,
            "end_second": second,
            "requests": one,
            "bytes_count": record_bytes(),
        }
    )


def aggregate_spans(
    spans: DataFrame, keys: Sequence[str], counters: Sequence[str] = ()
) -> DataFrame:
    """Merge the spans of each ``keys`` group into one span covering them all, summing ``counters``."""
    return spans.groupBy(*keys).agg(
        F.min("start_second").alias("start_second"),
        F.max("end_second").alias("end_second"),
        *sum_columns(*counters),
    )


def aggregate_spans_by_slot(
    spans: DataFrame, keys: Sequence[str], gap: int, counters: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each key's spans by the ``gap``-second ``slot`` in which they start."""
    return aggregate_spans(
        spans.withColumn("slot", time_bucket_index("start_second", gap)),
        [*keys, "slot"],
        counters,
    )


def number_sessions(slots: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session_no`` to spans aggregated by slot. Spans may be long and may overlap."""
    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("end_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = slots.withColumn("_opens", col("start_second") - max_previous_end > gap)
    return flagged.withColumn("session_no", count_if("_opens").over(key_window)).drop(
        "_opens"
    )


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: int, counters: Sequence[str]
) -> DataFrame:
    """Merge each key's spans, whether single requests or existing sessions, into complete sessions."""
    numbered = number_sessions(
        aggregate_spans_by_slot(spans, keys, gap, counters), keys, gap
    )
    return aggregate_spans(numbered, [*keys, "session_no"], counters).drop("session_no")

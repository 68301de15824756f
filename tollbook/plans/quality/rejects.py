"""Quarantine unparseable lines, count them by reason and group them by pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from tollbook.functions.aggregates import most_frequent, sum_columns
from tollbook.operators.parse import classify_lines, reject_lines
from tollbook.sources.storage import escape_glob
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder

# Maps each token kind to a regex that must match the whole token. The first match wins.
_TOKEN_KINDS = {
    "<ip>": r"(?i)(?:::ffff:)?\d{1,3}(?:\.\d{1,3}){3}|[0-9a-f:]*::[0-9a-f:]*+|[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}",
    "<int>": r"[+-]?\d{1,18}",
    "<long-int>": r"[+-]?\d++",
    "<decimal>": r"[+-]?\d++\.\d*+",
    "<grouped-number>": r"[+-]?\d++,[\d,.]++",
    "<dotted-number>": r"\d++\.[\d.]++",
    "<time>": r"\[?\d{1,4}[-/:]\w{2,3}[-/:]\d[\dTZ:.+-]*+[]|]?|[+-]\d{4}]",
    "<method>": r'(?i)"?(?:GET|POST|HEAD|PUT|DELETE|CONNECT|OPTIONS|PATCH|TRACE)',
    "<url>": r"[A-Za-z]++://.*+|[\w.-]++:\d++|/.*+",
    "<result>": r"[A-Z_]++/\d{0,3}",
    "<route>": r"[A-Z_]++/(?:-|\d[\d.]*+)",
    "<type>": r"(?i)(?:text|image|audio|video|font|application|multipart)/.*+",
    "<word>": r"(?i)(?!(?:nan|inf|infinity)\z)\p{L}[\p{L}\p{M}\d_.\\@-]*+",
}
# Regex replacements that remove differences between line patterns that do not indicate a defect.
_NORMALIZATION_RULES = {
    r"(<word>|<time>) (?=\1)": "",
    r"(?<=<url> |\A<ip> - )(?:<word>|-)(?!\S)": "<user>",
    r"(?<=<route> )-(?!\S)": "<type>",
    r"\A\z": "<blank>",
}


def count_by_reason(lines: DataFrame) -> DataFrame:
    """Return ``(reason, line_count, share)`` per observed reject reason; shares are of all lines, valid or not."""
    counts = classify_lines(lines).groupBy("reason").agg(count("*").alias("line_count"))
    # There are only four reasons, so the list is tiny; collecting it avoids a second scan for the total.
    collected = counts.agg(
        collect_list(struct("reason", "line_count")).alias("counts"),
        F.sum("line_count").alias("total"),
    )
    reason_counts = collected.select(inline("counts"), "total").filter(
        col("reason").isNotNull()
    )
    return reason_counts.select(
        "reason", "line_count", (col("line_count") / col("total")).alias("share")
    )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of ``log_lines`` that fail to parse, by reject reason."""
    return count_by_reason(read_table(spark, data_dir, "log_lines"))


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unparseable rows of ``log_lines`` to quarantine with their reject reason, and return them.

    Each run needs its own ``output_dir``, as an existing quarantine is never overwritten.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'rejected_lines')}/quarantine"
    rejected = reject_lines(
        read_table(spark, data_dir, "log_lines").drop("received_at")
    )
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(escape_glob(path))


def line_pattern(line: Column) -> Column:
    """A whole line with each token replaced by its kind, such as ``<ip> - <user> <time> <method> <url>``.

    Tokens of no known kind stay, with digits masked, because they are what tells formats apart. Runs
    of words or of time parts count as one, and white space that does not separate fields is named.
    """

    def classify_token(token: Column) -> Column:
        matches = [
            when(token.rlike(rf"(?s)\A(?:{pattern})\z"), name)
            for name, pattern in _TOKEN_KINDS.items()
        ]
        return coalesce(*matches, regexp_replace(token, r"\d+", "#"))

    marked_line = regexp_replace(line, r"[\p{Z}\p{C}&&\S]+", " <odd-space> ")
    token_kinds = transform(
        regexp_extract_all(marked_line, lit(r"\S+"), 0), classify_token
    )
    template = array_join(token_kinds, " ")
    for pattern, replacement in _NORMALIZATION_RULES.items():
        template = regexp_replace(template, pattern, replacement)
    return template


def group_by_pattern(lines: DataFrame) -> DataFrame:
    """Group rejected lines by reason and ``pattern`` (see :func:`line_pattern`).

    Each row has the line count, the first and last arrival times, the top proxy and the
    earliest example. Every rejected line is counted in exactly one row.
    """
    per_proxy = (
        reject_lines(lines)
        .groupBy("reason", line_pattern(col("line")).alias("pattern"), "proxy")
        .agg(
            count("*").alias("line_count"),
            F.min(struct("received_at", "line_id", "line")).alias("first"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    earliest = F.min("first")
    return per_proxy.groupBy("reason", "pattern").agg(
        *sum_columns("line_count"),
        count("proxy").alias("proxy_count"),
        *most_frequent(
            "top_proxy", "proxy", when(col("proxy").isNotNull(), col("line_count"))
        ),
        earliest["received_at"].alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        earliest["line_id"].alias("example_line_id"),
        earliest["line"].alias("example_line"),
    )


def rejected_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recurring patterns in rejected lines, to identify the formats and defects that reach the parser."""
    return group_by_pattern(read_table(spark, data_dir, "log_lines"))

"""Client transitions between hosts, and PageRank over the transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tollbook.functions import fields
from tollbook.operators.joins import with_group_totals
from tollbook.operators.ordered import with_quantile_blocks, with_lag
from tollbook.operators.page_rank import page_rank
from tollbook.operators.records import filter_dated_records, filter_records_with_host
from tollbook.operators.sessions import SESSION_GAP
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_host_transitions(records: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Return ``(client_ip, from_host, to_host)`` for consecutive HTML page views on different hosts."""
    html_records = with_quantile_blocks(
        filter_dated_records(records).filter(fields.media_type() == "text/html"),
        col("ts"),
    )
    page_views = (
        filter_records_with_host(html_records)
        .select("client_ip", "block", "ts", "host")
        .distinct()
    )
    gap = fields.epoch_second() - col("from_ts").cast("bigint")
    return (
        with_lag(
            page_views,
            ["client_ip"],
            col("block"),
            ["ts", "host"],
            from_host="host",
            from_ts="ts",
        )
        .filter((col("from_host") != col("host")) & (gap <= max_gap))
        .select("client_ip", "from_host", col("host").alias("to_host"))
    )


def count_host_transitions(records: DataFrame) -> DataFrame:
    """Count transitions and distinct clients per host pair, with its share of the source's outgoing transitions."""
    counts = materialize(
        find_host_transitions(records)
        .groupBy("from_host", "to_host")
        .agg(
            count("*").alias("moves"), count_distinct("client_ip").alias("client_count")
        )
    )
    totals = with_group_totals(
        counts, ["from_host"], "to_host", leaving=(F.sum, col("moves"))
    )
    return totals.select(
        *counts.columns, (col("moves") / col("leaving")).alias("share")
    )


def host_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often clients navigate from one host to another."""
    return count_host_transitions(read_table(spark, data_dir, "log_entries"))


def rank_hosts(records: DataFrame) -> DataFrame:
    """Return ``(host, score)`` with each host's PageRank in the transition graph, accurate to 1%."""
    edges = (
        find_host_transitions(records)
        .select("from_host", "to_host", lit(1))
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).withColumnRenamed("node", "host")


def host_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by PageRank over browsing transitions rather than by raw request counts."""
    return rank_hosts(read_table(spark, data_dir, "log_entries"))

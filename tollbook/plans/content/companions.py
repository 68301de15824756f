"""Exact set-similarity join for hosts whose audiences (client sets) have a Jaccard index of at least 0.5.

A naive self-join on client is infeasible because a gateway visits nearly every host. This module uses
the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
with the extended prefixes of Wang et al., "Can We Beat the Prefix Filtering?" (2012):

* Audiences of sizes ``m <= n`` are similar if they share ``ceil((m + n) / 3)`` clients. This overlap
  requires ``n <= 2m`` and is at least two thirds of ``m`` and half of ``n``.
* Sort each audience in the same global order, rarest clients first, and drop a suffix shorter than that
  fraction. The prefixes of similar audiences still share the required overlap minus the longer suffix length.
* Only prefixes are joined. Gateways sort last, so they generate a candidate pair only if they make up
  most of an audience. The few remaining candidates are then verified against the full audiences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tollbook.operators.joins import salted_join, with_group_totals
from tollbook.operators.ordered import with_running_aggregates
from tollbook.operators.records import filter_records_with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_similar_audiences(records: DataFrame, min_clients: int = 5) -> DataFrame:
    """Find host pairs with at least ``min_clients`` clients each and a Jaccard index of at least 0.5."""
    host_clients = materialize(
        filter_records_with_host(records).select("host", "client_ip").distinct()
    )
    prefixes = _rank_clients_by_rarity(host_clients, min_clients)
    small_audiences = host_clients.toDF("small", "client_ip")
    large_audiences = host_clients.toDF("large", "client_ip")
    pairs = (
        salted_join(
            _find_candidate_pairs(prefixes),
            small_audiences,
            ["small"],
            tile_rows=20_000,
        )
        .join(large_audiences, ["large", "client_ip"])
        .groupBy("small", "small_size", "large", "large_size")
        .agg(count("*").alias("shared_clients"))
        .filter(col("shared_clients") >= _min_overlap())
    )
    sides = [
        struct(col(side).alias("host"), col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    ]
    a = least(*sides)
    b = greatest(*sides)
    overlap = col("shared_clients")
    return pairs.select(
        a["host"].alias("host_a"),
        b["host"].alias("host_b"),
        a["size"].alias("clients_a"),
        b["size"].alias("clients_b"),
        overlap,
        (overlap / (a["size"] + b["size"] - overlap)).alias("similarity"),
    )


def _rank_clients_by_rarity(host_clients: DataFrame, min_clients: int) -> DataFrame:
    """Return prefix rows for hosts with enough clients, with audience ``size`` and client rarity rank (``place``)."""
    count_agg = (F.sum, lit(1))
    audiences = with_group_totals(host_clients, ["host"], "client_ip", size=count_agg)
    audiences = materialize(audiences.filter(col("size") >= min_clients))
    with_frequency = materialize(
        with_group_totals(audiences, ["client_ip"], "host", reach=count_agg)
    )
    # Break frequency ties by hash so that even the largest audience is split into small blocks.
    num_buckets = host_clients.sparkSession.sparkContext.defaultParallelism
    block = col("reach") * num_buckets + pmod(xxhash64("client_ip"), lit(num_buckets))
    ranked = with_running_aggregates(
        with_frequency, ["host"], block, ["client_ip"], place=count_agg
    )
    return materialize(
        ranked.filter(
            col("place") <= col("size") - _large_suffix_length(col("size"))
        ).drop("reach")
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Find pairs with enough prefix overlap. Sizes within a factor of two have equal or adjacent size classes."""
    size = col("size")
    size_class = length(F.bin(size))
    small_prefixes = prefixes.filter(
        col("place") <= size - _small_suffix_length(size)
    ).select(
        "client_ip",
        explode(array(size_class, size_class + 1)).alias("size_class"),
        col("host").alias("small"),
        size.alias("small_size"),
    )
    large_prefixes = prefixes.select(
        "client_ip",
        size_class.alias("size_class"),
        col("host").alias("large"),
        size.alias("large_size"),
    )
    m, n = col("small_size"), col("large_size")
    return (
        salted_join(small_prefixes, large_prefixes, ["client_ip", "size_class"])
        .filter((n <= 2 * m) & ((m < n) | ((m == n) & (col("small") < col("large")))))
        .groupBy("small", m, "large", n)
        .count()
        .filter(
            col("count")
            >= _min_overlap()
            - greatest(_small_suffix_length(m), _large_suffix_length(n))
        )
        .drop("count")
    )


def _min_overlap() -> Column:
    return ceil((col("small_size") + col("large_size")) / 3)


def _small_suffix_length(size: Column) -> Column:
    return ceil(2 * size / 3) - _min_prefix_overlap(size)


def _large_suffix_length(size: Column) -> Column:
    return ceil(size / 2) - _min_prefix_overlap(size)


def _min_prefix_overlap(size: Column) -> Column:
    """Return the required prefix overlap: just over 10% of ``size``, as large audiences overlap slightly by chance."""
    return 1 + floor(size / 10)


def companion_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts with similar client sets, which should be allowed or blocked together."""
    return find_similar_audiences(read_table(spark, data_dir, "log_entries"))

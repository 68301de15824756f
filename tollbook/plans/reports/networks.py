"""Attribution of traffic to client networks by CIDR block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from tollbook.functions.addresses import cidr_prefix_length, ipv4_to_long, network_bits
from tollbook.functions.aggregates import most_frequent, sum_columns, traffic_totals
from tollbook.sources.tables import read_table


def aggregate_traffic_by_network(records: DataFrame, networks: DataFrame) -> DataFrame:
    """Return traffic totals and the top client per network; unmatched addresses share a null ``network_id``.

    Addresses are assigned by longest prefix match, with ties broken by the smallest ``network_id``.
    Records are first aggregated by client. Each client address is then truncated to every prefix length
    in ``networks``, at most 33, which turns the range lookup into an equi-join.
    """
    prefix_length = col("length")
    base_address = ipv4_to_long(substring_index("cidr", "/", 1))
    cidr_blocks = (
        networks.withColumn("length", cidr_prefix_length(col("cidr")))
        .filter(prefix_length.isNotNull())
        .groupBy("length", network_bits(base_address, prefix_length).alias("bits"))
        .agg(F.min(struct("network_id", "site")).alias("network"))
    )
    prefix_lengths = lit(cidr_blocks.agg(collect_set("length")).first()[0]).cast(
        "array<int>"
    )

    clients = (
        records.groupBy("client_ip")
        .agg(*traffic_totals())
        .withColumn("address", ipv4_to_long(col("client_ip")))
        .withColumn(
            "length", explode_outer(when(col("address").isNotNull(), prefix_lengths))
        )
        .withColumn("bits", network_bits(col("address"), prefix_length))
        .join(cidr_blocks, ["length", "bits"], "left")
        .groupBy("client_ip", "requests", "bytes_count")
        .agg(
            max_by("network", when(col("network").isNotNull(), prefix_length)).alias(
                "network"
            )
        )
    )
    return clients.groupBy("network.network_id", "network.site").agg(
        *sum_columns("requests"),
        count("*").alias("client_count"),
        *sum_columns("bytes_count"),
        *most_frequent("mfip", "client_ip", col("requests")),
    )


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic totals and the top client for each network in ``client_networks``."""
    return aggregate_traffic_by_network(
        read_table(spark, data_dir, "log_entries"),
        read_table(spark, data_dir, "client_networks"),
    )

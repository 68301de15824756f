"""Hop distance of each client and host from known malware hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number, struct

from tollbook.functions.fields import MISSING_VALUE
from tollbook.operators.domain_rules import with_domain_rule
from tollbook.operators.graphs import compute_hop_distances
from tollbook.operators.joins import prepare_lookup_table
from tollbook.operators.records import filter_records_with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def trace_contacts(
    records: DataFrame,
    rules: DataFrame,
    category: str = "malware",
    max_clients_per_host: int = 10,
) -> DataFrame:
    """Return ``(node_kind, node_name, hops)`` for each host and client reachable from the hosts in ``category``.

    The traversal goes from hosts to their clients and on to those clients' rare hosts, with no depth limit.
    Non-seed hosts with more than ``max_clients_per_host`` clients are too common to be a signal and are excluded.
    """
    contacts = materialize(
        filter_records_with_host(records.filter(col("client_ip") != MISSING_VALUE))
        .select("host", "client_ip")
        .distinct()
    )
    classified_hosts = with_domain_rule(contacts.select("host").distinct(), rules)
    seeds = prepare_lookup_table(
        classified_hosts.filter(col("category") == category).select("host")
    )
    # Each task shuffles only a host's first few clients, which is enough to determine whether the host is rare.
    host_window = Window.partitionBy("host")
    rare_host_contacts = (
        contacts.withColumn(
            "place", row_number().over(host_window.orderBy("client_ip"))
        )
        .filter(col("place") <= max_clients_per_host + 1)
        .withColumn("clients", count("*").over(host_window))
        .filter(col("clients") <= max_clients_per_host)
    )
    traversable_contacts = materialize(
        rare_host_contacts.select(contacts.columns).union(
            contacts.join(seeds, "host", "left_semi")
        )
    )
    host_node = _node("host", "host")
    client_node = _node("client", "client_ip")
    edges = traversable_contacts.select(
        host_node.alias("source"), client_node.alias("target")
    )
    return compute_hop_distances(edges, seeds.select(host_node.alias("node"))).select(
        "node.*", "hops"
    )


def _node(kind: str, column: str) -> Column:
    return struct(lit(kind).alias("node_kind"), col(column).alias("node_name"))


def malware_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hop distance of clients and rare hosts from known malware hosts, for investigation triage."""
    return trace_contacts(
        read_table(spark, data_dir, "log_entries"),
        read_table(spark, data_dir, "domain_rules"),
    )

"""Test iterative graph jobs against brute-force references."""

from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, sql_rows, read_table_rows
from tollbook.plans.clients.users import identity_groups
from tollbook.plans.content.browsing import host_importance
from tollbook.plans.security.malware import malware_contact_distance


def test_identity_groups(spark, data_dir):
    records = [
        row
        for row in read_table_rows(data_dir, "log_entries")
        if row["client_ip"] != "-"
    ]
    request_counts = Counter(row["client_ip"] for row in records)
    ip_user_pairs = {
        (("ip", row["client_ip"]), ("user", row["user_name"])) for row in records
    }
    edges = [pair for pair in ip_user_pairs if pair[1][1] not in (None, "-")] + [
        (("ip", ip), ("ip", ip)) for ip in request_counts
    ]
    expected = []
    for component in brute_force.find_components(edges):
        addresses = [name for node_type, name in component if node_type == "ip"]
        totals = (
            len(addresses),
            len(component) - len(addresses),
            sum(request_counts[address] for address in addresses),
        )
        expected += [(address, min(addresses), *totals) for address in addresses]
    assert_rows_equal(identity_groups(spark, data_dir), expected)


def test_host_importance(spark, data_dir):
    transitions = [
        (row["from_host"], row["to_host"], row["moves"])
        for row in sql_rows(data_dir, "host_transitions")
    ]
    scores = dict(host_importance(spark, data_dir).collect())
    assert scores == pytest.approx(brute_force.exact_page_rank(transitions), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1 if transitions else 0)


def test_malware_contact_distance(spark, data_dir):
    records = sql_rows(data_dir, "entry_records")
    contacts = {
        (row["host"], row["client_ip"])
        for row in records
        if row["host"] and row["client_ip"] != "-"
    }
    client_counts = Counter(host for host, _ in contacts)
    rules = sorted(
        read_table_rows(data_dir, "domain_rules"),
        key=lambda rule: (-len(rule["domain_name"]), rule["rule_id"]),
    )

    def get_category(host):
        matches = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule['domain_name'].lower()}")
        )
        return next((rule["category"] for rule in matches), None)

    malware_hosts = {host for host in client_counts if get_category(host) == "malware"}
    edges = [
        (("host", host), ("client", ip))
        for host, ip in contacts
        if host in malware_hosts or client_counts[host] <= 10
    ]
    distances = brute_force.hop_distances(
        edges, [("host", host) for host in malware_hosts]
    )
    assert_rows_equal(
        malware_contact_distance(spark, data_dir),
        [(*node, distance) for node, distance in distances.items()],
    )

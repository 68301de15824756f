"""Brute-force reference implementations, in plain Python, for results that SQL cannot express."""

from __future__ import annotations

import gzip
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tests.support import read_table_rows


class Record(NamedTuple):
    ts: float
    client_ip: str
    size: int


def split_lines(file_path: str, file_bytes: bytes) -> list[str]:
    data = (
        gzip.decompress(file_bytes) if file_path.lower().endswith(".gz") else file_bytes
    )
    return [
        raw.decode(errors="replace")
        for raw in data.removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def read_lines_by_file(data_dir: str) -> dict[str, list[str]]:
    files = read_table_rows(data_dir, "log_files")
    return {
        file["file_path"]: split_lines(file["file_path"], file["file_bytes"])
        for file in files
    }


def parse(line: str) -> Record | None:
    tokens = re.findall(r"\S+", line, re.ASCII)
    try:
        numbers = int(float(tokens[0])), int(tokens[1]), int(tokens[4])
    except (IndexError, ValueError, OverflowError):
        return None
    if len(tokens) >= 10 and all(-(2**63) <= number < 2**63 for number in numbers):
        return Record(float(tokens[0]), tokens[2], numbers[1] + numbers[2])
    return None


def parse_records(lines: Iterable[str]) -> list[Record]:
    return [record for record in map(parse, lines) if record]


def compute_report_metrics(lines: Iterable[str]) -> tuple:
    records = parse_records(lines)
    if not records:
        return None, None, None, None, 0, 0.0, 0, 0
    client_counts = sorted(Counter(record.client_ip for record in records).items())
    events_per_second = Counter(int(record.ts) for record in records).values()
    most_frequent = max(client_counts, key=lambda item: item[1])
    least_frequent = min(client_counts, key=lambda item: item[1])
    return (
        *most_frequent,
        *least_frequent,
        max(events_per_second),
        len(records) / len(events_per_second),
        min(events_per_second),
        sum(record.size for record in records),
    )


def hop_distances(edges: Iterable[tuple], seeds: Iterable) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances = dict.fromkeys(seeds, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_components(edges: list[tuple]) -> list[set]:
    unvisited = {node for edge in edges for node in edge}
    components = []
    while unvisited:
        components.append(set(hop_distances(edges, [next(iter(unvisited))])))
        unvisited -= components[-1]
    return components


def exact_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank by solving the linear system for the random walk's stationary distribution."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    if not nodes:
        return {}
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * weights / weights.sum(axis=0), teleport
            ),
        )
    )

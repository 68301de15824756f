"""Small edge-case input tables with many ties, boundary values, nulls and duplicates.

All names, addresses, passwords and corrupted text in this file are synthetic test data.
"""

from __future__ import annotations

import gzip
import math
import random
from pathlib import Path

from tests.support import MONDAY, add_rows, utc_datetime, make_entry, line

DAY = 86_400
GATEWAY = "172.16.0.9"
CLIENTS = [
    *(f"10.0.{n // 4}.{n * 37 % 256}" for n in range(12)),
    *["-", "010.0.0.1", "10.0.0.256", "10.0.0"],
    *["::ffff:10.0.0.1", "2001:DB8::1", "2001:db8::1", "\uff5e", "\U0001f600"],
]
USERS = ["-", "-", "-", None, "ann", "Ann", "bo", "CORP\\bo", "zoë"]
CODES = ["TCP_MISS/200"] * 5 + [
    *[
        "TCP_HIT/200",
        "tcp_hit/200",
        "TCP_DENIED/407",
        "407",
        "TCP_DENIED/403",
        "A/B/401",
        "X407",
        "TCP_MISS/4070",
    ],
    *["TCP_MISS/503", "599", "TCP_MISS/600", "TCP_MISS/000", "NONE/-", None],
]
URLS = [
    *[
        "http://a.test/",
        "http://a.test/",
        "HTTPS://A.Test:8443/x?y=http://b.test/",
        "a.test:443",
        "b.test?q@r",
    ],
    *[
        "http://me:pw@x@www.b.test:80#top",
        "http://deep.er.www.b.test/",
        "http://notb.test/",
        "http://ÜBER.test/ä",
    ],
    *[
        "http://[2001:db8::1]:8080/",
        "h2c://odd.test/",
        "http://c.test:/",
        "http://c.test./",
        "ads.c.test:1:2",
    ],
    *["/bare/path", "http://", "http://-/", "http://:80/", "-", None],
]
TYPES = [
    "text/html",
    "text/html",
    "Text/HTML;charset=utf-8",
    "image/gif",
    ";charset=x",
    "-",
    "unknown",
    None,
]
DESTINATIONS = [
    "DIRECT/192.0.2.1",
    "DIRECT/192.0.2.2",
    "DIRECT/-",
    "DIRECT/",
    "PARENT/192.0.2.9",
    "NONE/-",
    None,
]
REQUEST_GAPS = [
    0,
    0,
    0,
    0,
    0.25,
    0.5,
    1,
    1,
    1,
    2,
    10,
    10.25,
    59,
    60,
    61,
    299,
    300,
    600,
    601,
    1800,
    1801,
    3600,
    3601,
]
EDGE_CASE_TIMESTAMPS = [
    -0.5,
    -0.0,
    0.0,
    0.5,
    7.0,
    -86_400.0,
    MONDAY * 1000.0,
    253_402_300_799.5,
    253_402_300_800.0,
    -(2.0**63),
]
INVALID_TIMESTAMPS = [math.nan, math.inf, -math.inf, 1e30, 2.0**63]

MALFORMED_LINES = [
    *[
        "",
        " \t ",
        "too short",
        line(MONDAY).rsplit(" ", 1)[0] + " ",
        line(MONDAY).replace(" ", "\u00a0", 1),
    ],
    *(
        line(MONDAY).replace(f"{MONDAY}.0", ts)
        for ts in ["nan", "inf", "1e30", "1e999", str(2**63 - 1), ".", "x"]
    ),
    *(line(MONDAY, header_size=size) for size in ["-", "7.0", "1,024", "+", 2**63]),
    *(line(MONDAY, response_size=size) for size in ["-", "12.5", "1e3", 2**64 - 1]),
    '10.0.0.1 - - [08/03/2024:12:12:45 +0000] "GET http://a.test/ HTTP/1.1" 200 437',
]
EDGE_CASE_LINES = [
    *(line(ts, "10.9.9.9") for ts in EDGE_CASE_TIMESTAMPS),
    " \x0b"
    + line(MONDAY + 5, response_type="image/gif").replace(" ", "\t\x0c ")
    + " \t",
    line(MONDAY + 5, header_size="+7", response_size="0000000000000000000007")
    + " extra tokens",
    *(
        line(MONDAY + ts, ip, url="NEW.a.test:443")
        for ts, ip in [(0.1, "10.0.0.9"), (0.9, "10.0.0.10"), (1, "1")]
    ),
    line(MONDAY + 6, url="http://a.test/" + "x" * 20_000),
    *(
        line(MONDAY).replace(f"{MONDAY}.0", ts)
        for ts in ["1.7070912e9", "+1707091200.", ".5"]
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    records = _generate_records(rng) + [
        make_entry(ts, "10.9.9.9", user_name="ann")
        for ts in EDGE_CASE_TIMESTAMPS + INVALID_TIMESTAMPS
    ]
    records += [
        make_entry(
            MONDAY,
            "",
            url="",
            user_name="",
            response_type="",
            http_method="",
            response_code="",
        )
    ]
    lines, files = _generate_lines(rng), _files(rng)
    add_rows(
        output_dir,
        log_files=files,
        analysis_requests=_requests(rng, [file["file_path"] for file in files]),
        client_labels=_generate_labels(rng),
        client_networks=_generate_networks(),
        domain_rules=_generate_rules(),
    )
    for rows in (records, lines):
        rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
    for part in range(3):
        add_rows(output_dir, log_entries=records[part::3], log_lines=lines[part::3])
    return str(output_dir)


def _random_record(rng: random.Random, ts: float, **overrides) -> dict:
    values = {
        "client_ip": GATEWAY if rng.random() < 1 / 3 else rng.choice(CLIENTS),
        "header_size": rng.choice([0, 1, 300, None]),
        "response_code": rng.choice(CODES),
        "response_size": rng.choice(
            [100, 100, 0, -1, -900, 2**31 + rng.randrange(9), rng.randrange(10**6)]
        ),
        "http_method": rng.choice(["GET", "GET", "get", "POST", None]),
        "url": rng.choice(URLS),
        "user_name": rng.choice(USERS),
        "destination_ip": rng.choice(DESTINATIONS),
        "response_type": rng.choice(TYPES),
    }
    return make_entry(ts, **{**values, **overrides})


def _generate_timestamps(
    rng: random.Random, start: float, count: int, gaps=REQUEST_GAPS
) -> list[float]:
    timestamps = [start]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + rng.choice(gaps))
    return timestamps


def _generate_records(rng: random.Random) -> list[dict]:
    """Generate log records. Most sequences start just before midnight, a boundary shared by all time buckets."""
    records = []
    for day in (0, 1, 2, 5, 6, 13, 20, 21, 22):
        midnight = MONDAY + day * DAY
        records += [
            _random_record(rng, ts)
            for ts in _generate_timestamps(
                rng, midnight - 40, 200, [0, 0, 0, 0.25, 1, 1]
            )
        ]
        records += [
            _random_record(rng, ts)
            for ts in _generate_timestamps(rng, midnight - 1800, 60)
        ]
        retry_fields = {
            "client_ip": f"10.7.0.{day % 3}",
            "url": "http://a.test/",
            "http_method": "GET",
            "response_size": 5,
        }
        for ts in _generate_timestamps(
            rng, midnight - rng.choice([1, 5, 10, 1800]), 80
        ):
            code = rng.choice(["TCP_DENIED/407"] * 3 + ["TCP_MISS/200"])
            records.append(_random_record(rng, ts, response_code=code, **retry_fields))
        poll_fields = {
            "client_ip": f"10.8.0.{day}",
            "url": "http://beat.test/",
            "response_code": rng.choice(CODES[-6:-3]),
        }
        poll_timestamps = _generate_timestamps(
            rng,
            midnight - 500,
            rng.choice([10, 11, 16]),
            [100] * 5 + [90, 110, 89, 111],
        )
        records += [
            _random_record(rng, ts, user_name="-", **poll_fields)
            for ts in poll_timestamps
        ]
    records += [make_entry(MONDAY + DAY - 3 + n // 12, "10.6.0.1") for n in range(96)]
    for host in range(40):
        client_ids = rng.sample(
            range(host % 4 * 3, host % 4 * 3 + 14), rng.randrange(3, 14)
        )
        records += [
            make_entry(MONDAY + 9000 + host, f"10.5.0.{n}", url=f"http://h{host}.test/")
            for n in client_ids
        ]
    for link in range(9):
        link_fields = {"url": f"http://link{link}.test/", "user_name": f"link{link}"}
        records += [
            make_entry(MONDAY + link, f"10.4.0.{n * 7 % 10}", **link_fields)
            for n in (link, link + 1)
        ]
    return records


def _generate_lines(rng: random.Random) -> list[dict]:
    def random_arrival_time(ts: float) -> float:
        cutoff = ts // DAY * DAY + DAY + 3600
        return rng.choice(
            [
                ts,
                ts + 1.5,
                ts // 120 * 120 + 120,
                ts - 30,
                ts + 2 * DAY,
                cutoff,
                cutoff - 0.001,
            ]
        )

    deliveries = [
        (line(**{**record, "destination_ip": "-"}), random_arrival_time(record["ts"]))
        for record in _generate_records(rng)
    ]
    deliveries += [
        (text, MONDAY + n) for n, text in enumerate(MALFORMED_LINES + EDGE_CASE_LINES)
    ]
    deliveries += [(text, arrival + 5) for text, arrival in rng.sample(deliveries, 200)]
    proxies = ["edge-1", "edge-1", "Edge-1", "edge-2", None]
    return [
        {
            "line_id": line_id,
            "proxy": rng.choice(proxies),
            "received_at": utc_datetime(arrival),
            "line": text,
        }
        for line_id, (text, arrival) in enumerate(deliveries)
    ]


def _files(rng: random.Random) -> list[dict]:
    line_pool = (
        [
            line(**_random_record(rng, ts))
            for ts in _generate_timestamps(rng, MONDAY - 900, 300)
        ]
        + MALFORMED_LINES
        + EDGE_CASE_LINES
    )

    def random_content(n_lines: int, line_ending: str = "\n") -> bytes:
        return "".join(
            text + line_ending for text in rng.choices(line_pool, k=n_lines)
        ).encode()

    shared_content = random_content(40)
    contents = {
        "a/access.log": shared_content,
        "a/access.log.gz": gzip.compress(shared_content),
        "a/_hidden.log": random_content(30, "\r\n")
        + shared_content[len(shared_content) // 2 :],
        "a/.dotted.log.GZ": gzip.compress(random_content(10, "\r"))
        + gzip.compress(random_content(10)),
        "b/with space [1] 100%+.log": b"\xef\xbb\xbf"
        + random_content(20).rstrip(b"\n"),
        "b/latin.log": line(MONDAY, "caf\xe9").encode("latin-1")
        + b"\n\xff\xfe\n\xe2\x82\n\n",
        "b/empty.log": b"",
        "b/empty.log.gz": gzip.compress(b""),
        "b/mark-only.log": b"\xef\xbb\xbf",
        "_c/foreign.log": "\n".join(MALFORMED_LINES).encode(),
    }
    return [
        {
            "file_path": path,
            "delivered_at": utc_datetime(MONDAY + (34 + n % 3) * DAY),
            "file_bytes": data,
        }
        for n, (path, data) in enumerate(contents.items())
    ]


def _requests(rng: random.Random, paths: list[str]) -> list[dict]:
    all_operations = ["mfip", "lfip", "eps", "bytes"]
    requests = [
        (rng.choices(paths, k=rng.randint(1, 5)), rng.choices(all_operations, k=3))
        for _ in range(30)
    ]
    requests += [([path], all_operations) for path in paths]
    requests += [
        (inputs, ["eps"]) for inputs in (None, [], [None], [paths[0], "a/missing.log"])
    ]
    requests += [
        (["a/missing.log"], ops)
        for ops in (None, [], [None], ["eps", None], ["MFIP"], ["eps", "top"])
    ]
    return [
        {"request_id": n, "input_paths": inputs, "operations": ops}
        for n, (inputs, ops) in enumerate(requests)
    ]


def _generate_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "client_ip": rng.choice([*CLIENTS, "10.99.0.1"]),
            "reviewed_at": utc_datetime(
                MONDAY + rng.choice([36, 36, 37, 37, 38]) * DAY
            ),
            "automated": rng.choice([True, False, False, None]),
        }
        for _ in range(60)
    ]


def _generate_networks() -> list[dict]:
    cidrs = [
        *["10.0.1.77/24", "10.0.1.0/24", "10.0.0.0/8", "10.0.0.0/16"],
        *["10.0.0.37/32", "010.005.000.000/29", "128.0.0.0/1"],
        *[
            "10.0.2.0/33",
            "10.0.2.0",
            "10.0.2.0/",
            "10.0.256.0/24",
            "10.0.2.0/24/1",
            "2001:db8::/32",
            "junk",
            None,
        ],
    ]
    return [
        {"network_id": 99 - n, "cidr": cidr, "site": f"site {n}" if n % 3 else None}
        for n, cidr in enumerate(cidrs)
    ]


def _generate_rules() -> list[dict]:
    rules = [
        ("B.test", "news", True),
        ("b.test", "sport", False),
        ("www.b.test", None, None),
        ("er.www.b.test", "deep", True),
        ("über.test", "News", True),
        ("link0.test", "malware", True),
        ("unvisited.test", "malware", True),
        ("h1.test", "Malware", False),
        ("test", "other", False),
    ]
    return [
        dict(zip(("rule_id", "domain_name", "category", "blocked"), (n, *rule)))
        for n, rule in enumerate(rules)
    ]

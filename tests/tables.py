"""Test data builders for the input tables. All hosts, paths and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hitledger.functions.clf import MONTHS
from hitledger.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 15, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_HOT_HOST = "proxy.example.net"
_HOSTS = [
    "",
    *"a.example.org A.Example.ORG b.c.example.org gateway x.y ÉCOLE.example trailing.dot.".split(),
    *"10.0.0.1 10.0.0.01 10.0.1.200 10.1.2.3 192.0.2.7 203.0.113.9 999.1.1.1 1.2.3.4.5".split(),
]
# U+FF5E sorts before U+1F33F by code point, but after it in UTF-16.
_ENDPOINTS = [
    "",
    *"/ / / /a/ /a/ /a/x.html /a/y.html /A/X.html /b/x.html /\uff5e/ /\U0001f33f/ //a//".split(),
    *"/f.pdf /f.zip /a/b/c.GIF /c.gif?x=b.c /long.extension9 /.hidden relative.html *".split(),
    *"/s?q=1&q=2&&p /s?q=1=2&=3 /s? /s?q=/a/?b /s?Q=é&q= /?next=/ /a/x.htm /a/xx.html".split(),
]
_STATUSES = [200] * 8 + [304] * 3 + [404] * 4 + [500, 503, 503, 206, 302, 599, 600, 7]
_SIZES = [0, 0, 1, 10, 10, 512, 4096, 3_000_000_000]
# Seconds between requests, covering boundary values for every threshold the operators use.
_GAPS = [0] * 8 + [
    1,
    1,
    2,
    20,
    58,
    59,
    60,
    61,
    299,
    300,
    301,
    600,
    601,
    1799,
    1800,
    1801,
]
_LAGS = [0.2] * 12 + [
    -3600.001,
    -3600,
    -5,
    1000,
    2000,
    3599,
    3600,
    3600.001,
    3601,
    90_000,
]
# Start times just before both New York DST transitions, a year boundary, a leap day and cutoffs.
_STARTS = [
    datetime(2023, 11, 5, 0, 50),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 14, 23, 30),
    datetime(2024, 2, 22, 23, 30),
    datetime(2024, 2, 28, 23, 30),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 5, 31, 23, 59),
]
_LINE_CORRUPTIONS = [
    lambda line: None,
    lambda line: "",
    lambda line: line[:40],
    lambda line: line[:50] + line,
    lambda line: " " + line,
    lambda line: line + " ",
    lambda line: line + "\u2028",
    lambda line: line + "9" * 20,
    lambda line: line + ' "-" "Agent/404 200"',
    lambda line: line.rpartition(" ")[0],
    lambda line: line.replace(" ", "\t"),
    lambda line: line.replace('" ', '"\u00a0'),
    lambda line: line.replace(" - - ", " - 404 "),
    lambda line: line.replace(" HTTP/1.1", ""),
    lambda line: line.replace(" HTTP", " 101 HTTP"),
    lambda line: line.replace(" HTTP", '"x y HTTP'),
    lambda line: line.replace("-0500", "+0530"),
    lambda line: line.replace("-0500", "-0030"),
    lambda line: line.replace(" -0500", ""),
    lambda line: line.replace("/Feb/", "/feb/").replace("31/May", "31/Apr"),
    lambda line: line.replace(":23:", ":24:", 1).replace(":00 -", ":60 -"),
    lambda line: line.replace("/2024:", "/1969:"),
]


def make_request(
    host="h.example", endpoint="/", status=200, size=100, time=NOON, **overrides
) -> dict:
    """Build a cleaned request record. ``time`` may be given in seconds after ``NOON``."""
    if isinstance(time, int):
        time = NOON + timedelta(seconds=time)
    fields = {
        "method": "GET",
        "protocol": "HTTP/1.1",
        "content_size": size,
        "time": time,
    }
    return {"host": host, "endpoint": endpoint, "status": status, **fields, **overrides}


def make_log_line(**fields) -> str:
    """Format ``make_request(**fields)`` as a Common Log Format line."""
    request = make_request(**fields)
    time = request["time"]
    timestamp = (
        f"{time:%d}/{MONTHS[time.month - 1]}/{time:%Y:%H:%M:%S} -0500" if time else "?"
    )
    request_line = f"{request['method']} {request['endpoint']} {request['protocol']}"
    return f'{request["host"]} - - [{timestamp}] "{request_line}" {request["status"]:03d} {request["content_size"] or "-"}'


def make_message(
    message_id: int, offset_seconds: float, value: str | None, server="web01"
) -> dict:
    """Build a feed message with ``shipped_at`` set to ``offset_seconds`` after ``NOON``."""
    shipped_at = NOON + timedelta(seconds=offset_seconds)
    return {
        "message_id": message_id,
        "server_name": server,
        "shipped_at": shipped_at,
        "value": value,
    }


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def history(spark: SparkSession, requests: list[dict]) -> DataFrame:
    """Build a ``request_history`` DataFrame with sequential IDs in input order."""
    return make_df(
        spark, "request_history", _add_sequential_ids(requests, "request_id")
    )


def lines(spark: SparkSession, values: list[str | None], file_id: int = 1) -> DataFrame:
    """Build an ``access_log`` DataFrame from raw lines, with sequential IDs in input order."""
    rows = [{"file_id": file_id, "value": value} for value in values]
    return make_df(spark, "access_log", _add_sequential_ids(rows, "line_id"))


def write(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with ties, boundary values, nulls, duplicates and host, file and message skew."""
    rng = random.Random(seed)
    return {
        "request_history": _add_sequential_ids(_edge_case_requests(rng), "request_id"),
        "access_log": _add_sequential_ids(_edge_case_lines(rng), "line_id"),
        "log_files": _edge_case_files(),
        "log_feed": _edge_case_feed(rng),
        "host_labels": _add_sequential_ids(_edge_case_labels(rng), "label_id"),
        "networks": _add_sequential_ids(_edge_case_networks(), "network_id"),
    }


def _edge_case_requests(rng: random.Random) -> list[dict]:
    def make_random_request(
        host: str, time: datetime | None, endpoints: list[str] = _ENDPOINTS
    ) -> dict:
        choices = (rng.choice(values) for values in (endpoints, _STATUSES, _SIZES))
        return make_request(
            host, *choices, time, method=rng.choice(["GET"] * 8 + ["HEAD", ""])
        )

    requests = [make_random_request(_HOT_HOST, _STARTS[1]) for _ in range(200)]
    requests += [
        make_random_request(host, None) for host in [*_HOSTS, "timeless.example"]
    ]
    for start in _STARTS:
        for host in [_HOT_HOST] * 3 + rng.sample(_HOSTS, 8):
            time, endpoints = start, ["/", *rng.sample(_ENDPOINTS, 5)]
            for _ in range(18):
                requests.append(make_random_request(host, time, endpoints))
                time += timedelta(seconds=rng.choice(_GAPS))
    for scanner_id, first_probe in enumerate([0, 4, 8, 20, 30]):
        paths = [
            f"/probe{n}.php"
            for n in range(first_probe, first_probe + (4 if first_probe == 30 else 5))
        ]
        requests += [
            make_request(f"scan{scanner_id}.example", path, 404, 0) for path in paths
        ]
    requests += [
        make_request(endpoint=typo, status=404)
        for typo in ["/a/x.hmtl", "/\U0001f33f", "?x"]
    ]
    requests += [
        make_request("monitor.example", time=n * 300 + rng.randrange(35))
        for n in range(30)
    ]
    requests += rng.sample(requests, 60)
    rng.shuffle(requests)
    return requests


def _maybe_corrupt_line(rng: random.Random, fields: dict) -> str | None:
    return (
        rng.choice(_LINE_CORRUPTIONS)(make_log_line(**fields))
        if rng.random() < 0.2
        else make_log_line(**fields)
    )


def _edge_case_lines(rng: random.Random) -> list[dict]:
    rows = [
        {
            "file_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99]),
            "value": _maybe_corrupt_line(rng, fields),
        }
        for fields in _edge_case_requests(rng)
    ]
    return rows + [
        {"file_id": 8, "value": value} for value in [None] + [make_log_line()] * 19
    ]


def _edge_case_files() -> list[dict]:
    files = [
        (1, "a.gz", "web01", 9),
        (2, "a.gz", "web01", 1),
        (3, "b.gz", None, 2),
        (4, "b.gz", "web02", 2),
        (5, "c.gz", "web02", 1),
        (6, "c.gz", "web02", 8),
        (7, "d.gz.tmp", "web03", 3),
        (8, "A.gz", "web03", 1),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "server_name": server,
            "delivered_at": NOON + timedelta(days=offset_days),
        }
        for file_id, name, server, offset_days in files
    ]


def _edge_case_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id, fields in enumerate(_edge_case_requests(rng)):
        offset_seconds = ((fields["time"] or NOON) - NOON).total_seconds() + rng.choice(
            _LAGS
        )
        server = rng.choice(["web01", "web02", None])
        message = make_message(
            message_id, offset_seconds, _maybe_corrupt_line(rng, fields), server
        )
        messages += [message] * rng.choice([1, 1, 1, 1, 2, 3])
    messages += [make_message(-1, 1, make_log_line(status=404))] * (len(messages) // 2)
    rng.shuffle(messages)
    return messages


def _edge_case_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "host": rng.choice([*_HOSTS, "absent.example"]),
            "is_robot": rng.choice([True, False, None]),
            "labelled_at": NOON + timedelta(hours=rng.randrange(2)),
        }
        for _ in range(30)
    ]


def _edge_case_networks() -> list[dict]:
    valid_cidrs = "10.0.0.0/8 10.0.0.0/16 10.0.9.9/16 10.0.0.1/32 10.0.1.128/25 192.0.0.0/05".split()
    invalid_cidrs = [
        "",
        "10.0.0.0",
        "10.1.0.0/33",
        "10.1.256.0/16",
        "10.1.2.0/024",
        "2001:db8::/32",
    ]
    return [
        {"cidr": cidr, "owner_name": f"Owner {index}" if index else None}
        for index, cidr in enumerate(valid_cidrs + invalid_cidrs)
    ]


def _add_sequential_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )

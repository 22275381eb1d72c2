"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hitledger.functions.clock import DAY, HOUR, MINUTE
from hitledger.functions.requests import MAX_BYTES
from hitledger.operators import abuse, bandwidth, quality
from hitledger.plans.catalog import QUERIES
from tests import tables
from tests.compare import assert_same_rows, to_rows
from tests.tables import make_log_line, make_request

SECONDS_TO_MIDNIGHT = 12 * HOUR


def test_periodic_pollers_reports_period_in_seconds_at_any_rate(spark):
    periods = (1, 10, 15, 30, 90)
    regular_polls = [
        make_request(f"{p}.example", time=n * p) for p in periods for n in range(25)
    ]
    jittered_polls = [
        make_request("jitter.example", time=n * 300 + n % 3 * 10) for n in range(25)
    ]
    proxy_requests = [make_request("proxy.example", time=n // 3) for n in range(300)]
    aperiodic_requests = [make_request("reader.example", time=n * n) for n in range(60)]
    pollers_df = abuse.periodic_pollers(
        tables.history(
            spark, regular_polls + jittered_polls + proxy_requests + aperiodic_requests
        )
    )
    expected = [(f"{p}.example", "/", p, 24, 24) for p in periods]
    assert_same_rows(
        to_rows(pollers_df), [*expected, ("jitter.example", "/", 310, 24, 24)]
    )


def test_aborted_downloads_uses_file_size_as_of_request_time(spark):
    sizes_by_endpoint = {
        "/grown.zip": [1000] * 100 + [1001],
        "/shrunk.zip": [300, 1000, 1000, 900, 800, 800, 799],
        "/rare.zip": [10, 50, 20],
    }
    requests = [
        make_request(endpoint=endpoint, size=size, time=day * DAY)
        for endpoint, daily_sizes in sizes_by_endpoint.items()
        for day, size in enumerate(daily_sizes)
    ]
    duplicate_request = make_request(endpoint="/rare.zip", size=10, time=0)
    result_df = bandwidth.aborted_downloads(
        tables.history(spark, [*requests, duplicate_request])
    )
    assert sorted(to_rows(result_df)) == [
        ("/grown.zip", 1000, 101, 0, 0),
        ("/rare.zip", 50, 1, 3, 40),
        ("/shrunk.zip", 800, 4, 3, 1999),
    ]


def test_reports_count_and_first_line_per_parse_error_type(spark):
    lines = [
        make_log_line(size=0),
        None,
        "",
        "torn",
        make_log_line(host="gateway", time=None),
        make_log_line().replace("15/Jan", "31/Feb"),
        make_log_line(endpoint="/a b c"),
        make_log_line().replace(" HTTP/1.1", ""),
        make_log_line(host="gateway", status=999) + "x",
    ]
    assert sorted(to_rows(quality.line_damage_report(tables.lines(spark, lines)))) == [
        ("empty_line", 1, 1, 3),
        ("impossible_time", 1, 1, 6),
        ("no_host", 2, 1, 5),
        ("no_protocol", 1, 1, 8),
        ("no_request", 1, 1, 7),
        ("no_status", 1, 1, 4),
        ("no_timestamp", 1, 1, 5),
        ("null_line", 1, 1, 2),
        ("unknown_status", 1, 1, 9),
        ("unreadable_size", 1, 1, 9),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_queries_handle_extreme_sizes_without_overflow(spark, tmp_path, ansi):
    oversized_requests = [
        {
            "host": "10.0.0.1",
            "endpoint": "/f.zip",
            "status": status,
            "size": size,
            "time": second,
        }
        for second, size in enumerate([MAX_BYTES, MAX_BYTES, MAX_BYTES - 1])
        for status in (200, 200, 304)
    ]
    edge_case_tables = tables.generate_edge_case_tables()
    data_dir = tables.write(
        tmp_path,
        request_history=[
            {"request_id": n, **make_request(**fields)}
            for n, fields in enumerate(oversized_requests)
        ],
        access_log=[
            dict(line_id=n, file_id=1, value=make_log_line(**fields))
            for n, fields in enumerate(oversized_requests)
        ],
        log_feed=[
            tables.make_message(n, 9, make_log_line(**fields))
            for n, fields in enumerate(oversized_requests)
        ],
        log_files=edge_case_tables["log_files"],
        networks=edge_case_tables["networks"],
    )

    def collect_byte_metrics(name):
        session = spark.newSession()
        session.conf.set("spark.sql.ansi.enabled", ansi)
        result = QUERIES[name].run(session, data_dir).toArrow().to_pydict()
        return [
            value
            for column in result
            if column.endswith("_bytes")
            for value in result[column]
        ]

    query_names = [
        name for name, query in QUERIES.items() if "_bytes" in (query.sql or "")
    ]
    query_names += ["anomalous_host_days", "endpoint_templates"]
    with ThreadPoolExecutor(max_workers=5) as pool:
        for name, byte_metrics in zip(
            query_names, pool.map(collect_byte_metrics, query_names)
        ):
            assert set(byte_metrics) <= {0, MAX_BYTES}, name

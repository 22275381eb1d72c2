"""Tests for log line parsing rules. All lines are synthetic, and many are malformed on purpose."""

import gzip
import re
import time
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hitledger.functions.clf import MONTHS
from hitledger.operators import errors, parsing, quality, traffic
from hitledger.sources.logfiles import scan_log_lines
from tests import tables
from tests.compare import to_rows

LOG_TIMESTAMP = "[04/Jul/1995:08:01:02 -0400]"
PARSED_TIMESTAMP = datetime(1995, 7, 4, 8, 1, 2)
GET = ("GET", "/i.html", "HTTP/1.0")
UNPARSED_REQUEST = ("", "", "")

# Maps each line to its hand-computed host, method, endpoint, protocol, status, size and time.
EDGE_CASE_LINES = {
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200 1000': (
        "a.org",
        *GET,
        200,
        1000,
        PARSED_TIMESTAMP,
    ),
    f'10.0.0.1 - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 404 -': (
        "10.0.0.1",
        *GET,
        404,
        None,
        PARSED_TIMESTAMP,
    ),
    f'gateway - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 404 -': (
        "",
        *GET,
        404,
        None,
        PARSED_TIMESTAMP,
    ),
    f'a.b - ann {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 304 0': (
        "",
        *GET,
        304,
        0,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html" 200 3000': (
        "a.org",
        "GET",
        "/i.html",
        "",
        200,
        3000,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /my file HTTP/1.0" 404 -': (
        "a.org",
        *UNPARSED_REQUEST,
        404,
        None,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /room 101 HTTP/1.0" 200 50': (
        "a.org",
        *UNPARSED_REQUEST,
        101,
        50,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /my file" 200 10': (
        "a.org",
        "GET",
        "/my",
        "file",
        200,
        10,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200 5 "-" "x/1"': (
        "a.org",
        *GET,
        200,
        None,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200': (
        "a.org",
        *GET,
        None,
        200,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200 7\u2028': (
        "a.org",
        *GET,
        200,
        None,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200 {2**32}': (
        "a.org",
        *GET,
        200,
        2**32,
        PARSED_TIMESTAMP,
    ),
    f'a.org - - {LOG_TIMESTAMP} "GET /i.html HTTP/1.0" 200 {2**63}': (
        "a.org",
        *GET,
        200,
        None,
        PARSED_TIMESTAMP,
    ),
    "cut.example.org": ("", *UNPARSED_REQUEST, None, None, None),
    "": ("", *UNPARSED_REQUEST, None, None, None),
    None: (None,) * 7,
}

TIMESTAMP_CASES = {
    "10/Mar/2024:02:30:00 -0500": datetime(2024, 3, 10, 2, 30),
    "29/Feb/2024:23:59:59 +0530": datetime(2024, 2, 29, 23, 59, 59),
    "29/Feb/2023:00:00:00 -0500": None,
    "31/Apr/2024:00:00:00 -0500": None,
    "00/Apr/2024:00:00:00 -0500": None,
    "01/apr/2024:00:00:00 -0500": None,
    "01/Mrz/2024:00:00:00 -0500": None,
    "01/004/2024:00:00:00 -0500": None,
    "01/Apr/0000:00:00:00 -0500": None,
    "01/Apr/2024:24:00:00 -0500": None,
    "01/Apr/2024:23:59:60 -0500": None,
    "01/Apr/2024:00:00:00": None,
}

slow_test_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def reference_parse_line(line):
    def match_groups(pattern, default):
        match = re.search(pattern, line, re.ASCII)
        return match.groups() if match else default

    (status,), (size,) = match_groups(r"\s(\d{3})\s", [None]), match_groups(
        r"\s(\d+)\Z", [None]
    )
    return (
        *match_groups(r"^(\S+\.\S{2,})\s", [""]),
        *match_groups(r"\[(\d\d/\w{3}/\d{4}(?::\d\d){3} [+-]\d{4})\]", [""]),
        *match_groups(r'"(\S+)\s(\S+)\s*(\S*)"', UNPARSED_REQUEST),
        status and int(status),
        int(size) if size and int(size) < 2**63 else None,
    )


def collect_in_line_order(df):
    return to_rows(df.orderBy("line_id").drop("line_id", "file_id"))


def test_edge_case_lines_parse_to_expected_fields(spark):
    parsed_df = parsing.parse_access_log(tables.lines(spark, list(EDGE_CASE_LINES)))
    assert collect_in_line_order(parsing.with_event_time(parsed_df)) == list(
        EDGE_CASE_LINES.values()
    )


def test_timestamp_parses_to_local_time_or_null(spark):
    lines_df = tables.lines(
        spark,
        [f'a.org - - [{timestamp}] "GET /" 200 1' for timestamp in TIMESTAMP_CASES],
    )
    assert [
        row[-1] for row in collect_in_line_order(parsing.clean_access_log(lines_df))
    ] == [*TIMESTAMP_CASES.values()]


def test_single_edit_mutations_match_reference_parser(spark):
    line = tables.make_log_line(endpoint="/a.b")
    fragments = [
        "",
        " ",
        "\t",
        "\x0b",
        "\u00a0",
        '"',
        "[",
        "]",
        ".",
        "7",
        " 404 ",
        ' "x y" ',
        "é",
    ]
    mutated_lines = [
        line[:position] + fragment + line[position + num_removed :]
        for position in range(len(line) + 1)
        for num_removed in (0, 1)
        for fragment in fragments
    ]
    parsed_df = parsing.parse_access_log(tables.lines(spark, mutated_lines))
    assert collect_in_line_order(parsed_df) == [
        reference_parse_line(line) for line in mutated_lines
    ]


@slow_test_settings
@given(st.randoms(use_true_random=True))
def test_random_fragments_match_reference_parser(spark, rng):
    fragments = [
        " ",
        " ",
        " ",
        "\t",
        '"',
        '"',
        ".",
        "ab",
        "/",
        "200",
        "7",
        LOG_TIMESTAMP,
        "\u0085",
    ]
    lines = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(2000)]
    parsed_df = parsing.parse_access_log(tables.lines(spark, lines))
    assert collect_in_line_order(parsed_df) == [
        reference_parse_line(line) for line in lines
    ]


@slow_test_settings
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "host": st.from_regex(
                    r"[a-zA-Z0-9]{1,9}\.[a-z0-9.]{2,9}", fullmatch=True
                ),
                "method": st.sampled_from(["GET", "POST", "get"]),
                "endpoint": st.from_regex(r"/[!-~é庭]{0,30}", fullmatch=True),
                "protocol": st.sampled_from(["HTTP/1.0", "HTTP/2"]),
                "status": st.integers(0, 999),
                "content_size": st.integers(0, 2**63 - 1),
                "time": st.datetimes(datetime(1000, 1, 1)).map(
                    lambda t: t.replace(microsecond=0)
                ),
            }
        ),
        min_size=20,
        max_size=40,
    )
)
def test_requests_round_trip_through_log_format(spark, requests):
    lines_df = tables.lines(
        spark, [tables.make_log_line(**fields) for fields in requests]
    )
    cleaned_df = (
        parsing.clean_access_log(lines_df).orderBy("line_id").drop("line_id", "file_id")
    )
    assert cleaned_df.toArrow().to_pylist() == requests


def test_invalid_utf8_does_not_corrupt_other_fields(spark, tmp_path):
    latin1_line = tables.make_log_line(endpoint="/café/", size=12345).encode("latin-1")
    (tmp_path / "a.gz").write_bytes(gzip.compress(latin1_line))
    cleaned_df = parsing.clean_access_log(scan_log_lines(spark, str(tmp_path)))
    expected = ("h.example", "GET", "/caf\ufffd/", "HTTP/1.1", 200, 12345, tables.NOON)
    assert to_rows(cleaned_df) == [expected]


def test_parses_all_month_abbreviations(spark):
    timestamps = [datetime(2024, month, 1) for month in range(1, len(MONTHS) + 1)]
    cleaned_df = parsing.clean_access_log(
        tables.lines(spark, [tables.make_log_line(time=t) for t in timestamps])
    )
    assert [row[-1] for row in collect_in_line_order(cleaned_df)] == timestamps


def test_long_unmatched_tokens_parse_within_time_limit(spark):
    token = "a." * 100_000
    lines_df = tables.lines(
        spark, [token, tables.make_log_line(endpoint=f"/{token} x y")]
    )
    start = time.monotonic()
    parsed_rows = parsing.parse_access_log(lines_df).orderBy("line_id").collect()
    assert time.monotonic() - start < 15
    assert [(row.host, row.endpoint) for row in parsed_rows] == [
        ("", ""),
        ("h.example", ""),
    ]


def test_lines_with_many_quotes_parse_within_time_limit(spark):
    quotes = '"' * 8000
    lines_df = tables.lines(spark, [quotes, f'{quotes} x y z "GET /a" 200 5'] * 500)
    start = time.monotonic()
    counts_df = (
        parsing.extract_request(lines_df)
        .groupBy("method", "endpoint", "protocol")
        .count()
    )
    assert sorted(to_rows(counts_df)) == [("", "", "", 500), ("GET", "/a", "", 500)]
    assert time.monotonic() - start < 15


def test_reports_on_edge_case_lines(spark):
    lines_df = tables.lines(spark, list(EDGE_CASE_LINES))
    requests_df = parsing.clean_access_log(lines_df)
    null_lines = quality.null_line_count(lines_df).first().null_lines

    assert (
        requests_df.count(),
        quality.lines_missing_status(lines_df).count(),
        null_lines,
    ) == (12, 3, 1)
    assert to_rows(quality.blank_counts(requests_df)) == [(2, 2, 2, 3)]
    assert to_rows(traffic.status_frequency(requests_df)) == [
        (101, 1),
        (200, 7),
        (304, 1),
        (404, 3),
    ]
    assert to_rows(traffic.top_hosts(requests_df, k=2)) == [("a.org", 9), ("", 2)]
    assert to_rows(traffic.daily_requests_per_host(requests_df)) == [(4, 12, 3, 4.0)]
    assert to_rows(errors.top_not_found_hosts(requests_df, k=2)) == [
        ("", 1),
        ("10.0.0.1", 1),
    ]
    assert to_rows(errors.not_found_by_hour(requests_df)) == [(8, 3)]

"""Field extraction for the Common Log Format.

    host ident user [dd/Mon/yyyy:HH:mm:ss -zzzz] "method endpoint protocol" status size

Each field is the first match of its own regex, so one malformed field does not prevent parsing
the others. Unmatched string fields are ``''`` and unmatched numeric fields are null.

Running one regex per field on every line dominates the cost of a log job. Most lines therefore
take a fast path: a single anchored match, ``extract_well_formed_prefix``, followed by slicing at
known byte offsets. The rest fall back to the per-field regexes. Both paths give the same fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    str_to_map,
    substring,
    substring_index,
    try_element_at,
    when,
)

from hitledger.functions.text import before_first

# Field patterns in Java regex syntax. HOST and REQUEST try each token once, at its first dot or
# quote, so a failed match on a long token takes linear time. "\z" matches the end of input.
TIMESTAMP_VALUE = r"\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"
HOST = r"^((?>\S+?\.)\S{2,})\s"
TIMESTAMP = rf"\[({TIMESTAMP_VALUE})\]"
REQUEST = r'(?<!\S)[^\s"]*+"(\S++)\s(\S+)(?:\s+(\S*))?"'
STATUS = r"\s(\d{3})\s"
SIZE = r"\s(\d+)\z"

# Matches a well-formed line through its status. Quoted fields (e.g. referrer) may follow the size.
WELL_FORMED_PREFIX = (
    rf'^[\w-]+\.[\w.-]{{2,}} - - \[{TIMESTAMP_VALUE}\] "[A-Z]+ /\S* HTTP/\d\.\d" \d\d\d '
    r'(?=(?:\d+|-)(?:\z| ".*"\z))'
)

# Month abbreviations as servers log them; any other spelling makes the timestamp unparseable.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def extract_well_formed_prefix(line: Column) -> Column:
    """Return the text before the size field if the line is well formed, otherwise ``''``."""
    return regexp_extract(line, WELL_FORMED_PREFIX, 0)


def parse_fields(line: Column, prefix: Column) -> dict[str, Column]:
    """Parse ``line`` into seven named fields, given its ``extract_well_formed_prefix`` result."""
    is_well_formed = prefix != ""
    positional_fields = _extract_fields_by_position(line, prefix)
    return {
        name: when(is_well_formed, positional_fields[name]).otherwise(regex_field)
        for name, regex_field in _extract_fields_by_regex(line).items()
    }


def has_status(line: Column) -> Column:
    """Check whether the line contains a three-digit token surrounded by whitespace."""
    return _last_words(line, 3).rlike(STATUS) | line.rlike(STATUS)


def has_size(line: Column) -> Column:
    """Check whether the line ends with whitespace followed by one or more digits."""
    return _last_words(line, 2).rlike(SIZE)


def parse_local_timestamp(timestamp: Column) -> Column:
    """Parse a timestamp field as local time, ignoring its UTC offset; null if invalid."""
    month_map = str_to_map(
        lit(",".join(f"{name}:-{n}-" for n, name in enumerate(MONTHS, 1)))
    )
    year = nullif(_byte_substring(timestamp, 7, 4), lit("0000"))
    month = try_element_at(month_map, _byte_substring(timestamp, 3, 3))
    iso = concat(
        year,
        month,
        _byte_substring(timestamp, 0, 2),
        lit(" "),
        _byte_substring(timestamp, 12, 8),
    )
    return iso.try_cast("timestamp_ntz")


def utc_offset_seconds(timestamp: Column) -> Column:
    """Return the UTC offset of a timestamp field in seconds, e.g. 19800 for ``+0530``."""
    hhmm = _byte_substring(timestamp, 21, 5).try_cast("int")
    return (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60


def _extract_fields_by_regex(line: Column) -> dict[str, Column]:
    def parse_number(digits: Column, sql_type: str) -> Column:
        # A failed try_cast costs a JVM exception, so null out the common case (empty string) first.
        return nullif(digits, lit("")).try_cast(sql_type)

    return {
        "host": regexp_extract(line, HOST, 1),
        "timestamp": regexp_extract(line, TIMESTAMP, 1),
        "method": regexp_extract(line, REQUEST, 1),
        "endpoint": regexp_extract(line, REQUEST, 2),
        "protocol": regexp_extract(line, REQUEST, 3),
        "status": parse_number(regexp_extract(line, STATUS, 1), "int"),
        "content_size": parse_number(
            regexp_extract(_last_words(line, 2), SIZE, 1), "bigint"
        ),
    }


def _extract_fields_by_position(line: Column, prefix: Column) -> dict[str, Column]:
    """Slice fields by byte offset. In the prefix, only host, method and endpoint vary in length."""
    timestamp_width = len("dd/Mon/yyyy:HH:mm:ss -zzzz")
    host = before_first(prefix, " ")
    timestamp_start = octet_length(host) + len(" - - [")
    request_start = timestamp_start + (timestamp_width + len('] "'))
    prefix_end = octet_length(prefix)
    protocol_start = prefix_end - len('HTTP/1.1" 200 ')
    method_and_endpoint = _byte_substring(
        prefix, request_start, protocol_start - 1 - request_start
    )
    ends_in_size = ~line.endswith("-") & ~line.endswith('"')
    # Prefix offsets do not apply to the raw line, where invalid UTF-8 sequences take fewer bytes.
    size = when(ends_in_size, _last_words(line, 1))
    return {
        "host": host,
        "timestamp": _byte_substring(prefix, timestamp_start, timestamp_width),
        "method": before_first(method_and_endpoint, " "),
        "endpoint": _last_words(method_and_endpoint, 1),
        "protocol": _byte_substring(prefix, protocol_start, len("HTTP/1.1")),
        "status": _byte_substring(prefix, prefix_end - len("200 "), 3).try_cast("int"),
        "content_size": size.try_cast("bigint"),
    }


def _byte_substring(text: Column, offset: Column | int, length: Column | int) -> Column:
    """Take a substring by zero-based byte offset, to avoid decoding the preceding characters."""
    return substring(text.cast("binary"), offset + 1, length).cast("string")


def _last_words(text: Column, count: int) -> Column:
    return substring_index(text, " ", -count)

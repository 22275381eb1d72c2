"""Column expressions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    call_function,
    lit,
    regexp_extract,
    split,
    when,
)

ADDRESS_BITS = 32

_DOTTED_QUAD = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"


def is_dotted_quad(text: Column) -> Column:
    """Check for four dot-separated groups of one to three digits, without range validation."""
    return text.rlike(rf"^{_DOTTED_QUAD}\z")


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a long, or null if the address is invalid."""
    octets = split(ip, r"\.").try_cast("array<bigint>")
    ip_long = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return when(is_dotted_quad(ip), when(array_max(octets) <= 255, ip_long))


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length of ``a.b.c.d/length``, or null if malformed or above 32."""
    length = regexp_extract(cidr, rf"^{_DOTTED_QUAD}/(\d{{1,2}})\z", 1).try_cast("int")
    return when(length <= ADDRESS_BITS, length)


def network_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the first ``prefix_length`` bits of an address, which identify its CIDR block."""
    return call_function("shiftright", ip_long, ADDRESS_BITS - prefix_length)

"""Column expressions that parse IPv4 addresses and CIDR blocks into integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, split_part, substring_index, when

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_CIDR_PATTERN = rf"\A{_IPV4_PATTERN}/0*(?:3[0-2]|[12]?[0-9])\z"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to a bigint. Return null for any other string, including IPv6."""
    octets = [
        split_part(address, lit("."), lit(position)).try_cast("bigint")
        for position in (1, 2, 3, 4)
    ]
    numeric_address = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[
        3
    ]
    return when(address.rlike(rf"\A{_IPV4_PATTERN}\z"), numeric_address)


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length of ``a.b.c.d/length``, or null if it is not a valid IPv4 CIDR block."""
    return when(
        cidr.rlike(_CIDR_PATTERN), substring_index(cidr, "/", -1).try_cast("int")
    )


def network_bits(address: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric address."""
    return call_function("shiftright", address, ADDRESS_BITS - prefix_length)

"""Parse network addresses from access logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_endpoint(endpoint: Column) -> tuple[Column, Column]:
    """Split ``host:port`` into two strings at the last colon with text on both sides, so IPv6 hosts stay intact."""
    length = F.length(endpoint)
    port_length = F.length(F.substring_index(F.left(endpoint, length - 1), ":", -1)) + 1
    return F.left(endpoint, length - port_length - 1), endpoint.substr(
        -port_length, length
    )


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-quad IPv4 address to a long. Return null for any other string."""
    octets = F.split(address, r"\.").try_cast("array<bigint>")
    number = F.aggregate(
        octets, F.lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )
    return F.when(
        address.rlike(r"\A\d{1,3}(?:\.\d{1,3}){3}\z") & (F.array_max(octets) <= 255),
        number,
    )

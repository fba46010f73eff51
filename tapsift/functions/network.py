"""Column expressions for packet fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapsift.functions.time import MINUTE, seconds

# The ``tcp_flag`` values that start and complete a TCP handshake.
SYN, ACK = "S", "A"

SIZE_BIN_BYTES = 100
ALLOWED_DELAY_SECONDS = 5 * MINUTE

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def size_bin(size: Column, width: int = SIZE_BIN_BYTES) -> Column:
    """Return the upper bound of a packet size's bin: 0 and 99 map to 100, and 100 maps to 200.

    The division truncates toward zero, so the invalid size -1 also maps to 100.
    """
    return (F.call_function("div", size.cast("long"), F.lit(width)) + 1) * width


def is_usable() -> Column:
    """Return whether a packet has the non-null timestamp and size that every metric requires."""
    return F.col("packet_time").isNotNull() & F.col("bytes").isNotNull()


def is_late(max_delay_seconds: int = ALLOWED_DELAY_SECONDS) -> Column:
    """Return whether a packet reached the collector more than ``max_delay_seconds`` after capture."""
    return F.col("loaded_at") > F.col("packet_time") + seconds(max_delay_seconds)


def ipv4_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to a number; null for hostnames, IPv6, padding or leading zeros."""
    octets = F.split(address, r"\.")
    number = sum(
        F.shiftleft(F.get(octets, index).try_cast("long"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )
    return F.when(
        address.rlike(rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"), number
    )


def ipv4_text(number: Column) -> Column:
    """Format a number as a dotted IPv4 address. Inverse of :func:`ipv4_number`."""
    octets = (
        F.shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    )
    return F.concat_ws(".", *octets)


def ipv4_network(number: Column, prefix_length: Column) -> Column:
    """Return the network address of ``number`` for the given CIDR prefix length."""
    host_bits = 32 - prefix_length
    return F.call_function(
        "shiftleft", F.call_function("shiftright", number, host_bits), host_bits
    )

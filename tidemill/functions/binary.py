"""Functions for decoding and formatting fixed-width binary integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column


def decode_uint_be(data: ColumnLike) -> Column:
    """Decode up to seven bytes as a big-endian unsigned integer."""
    return F.conv(F.hex(data), 16, 10).cast("long")


def decode_uint_le(data: ColumnLike, offset: int, width: int) -> Column:
    """Decode ``width`` bytes at the zero-based ``offset`` as a little-endian unsigned integer."""
    return decode_uint_be(
        F.concat(
            *[
                F.substring(data, offset + position, 1)
                for position in range(width, 0, -1)
            ]
        )
    )


def format_ipv4(address: ColumnLike) -> Column:
    """Format a 32-bit IPv4 address in dotted-decimal notation, most significant octet first."""
    octets = [
        F.shiftright(as_column(address), shift).bitwiseAND(255)
        for shift in (24, 16, 8, 0)
    ]
    return F.concat_ws(".", *[octet.cast("string") for octet in octets])

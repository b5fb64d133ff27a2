"""Encode and decode flat Avro records in the Confluent wire format.

A message consists of a zero magic byte, a big-endian 32-bit schema ID and one record. Spark's ``from_avro``
requires a separately installed module and accepts trailing bytes and invalid UTF-8, so this module uses
column expressions to strictly decode records with string and enum fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.binary import decode_uint_be
from tidemill.functions.columns import evaluate_once, all_not_null, make_struct
from tidemill.functions.text import decode_utf8

# A 32-bit varint takes up to five bytes, each with seven data bits and a continuation bit.
_MAX_VARINT_BYTES = 5
_CONTINUATION_BIT = 0x80


@dataclass(frozen=True)
class TaggedRecord:
    """An Avro schema ID and its ordered fields, each mapped to its enum symbols or to ``None`` for a string."""

    schema_id: int
    fields: Mapping[str, Sequence[str] | None]

    @property
    def _header(self) -> bytes:
        return b"\0" + self.schema_id.to_bytes(4, "big")

    def decode(self, messages_df: DataFrame, payload_col: str) -> DataFrame:
        """Replace the payload with its decoded fields, dropping messages that are not exactly one valid record."""
        passthrough_cols = messages_df.drop(payload_col).columns
        header = self._header
        df = messages_df.where(
            F.substring(payload_col, 1, len(header)) == F.lit(header)
        )
        remaining = F.substr(payload_col, F.lit(len(header) + 1))
        for name, symbols in self.fields.items():
            df = df.withColumn("_rest", remaining).withColumn(
                "_number", evaluate_once(_decode_varint(F.col("_rest")))
            )
            length_or_index = F.col("_number.value")
            body = F.substr("_rest", F.col("_number.width") + 1)
            if symbols is None:
                value = F.when(
                    length_or_index <= F.length(body),
                    decode_utf8(F.substr(body, F.lit(1), length_or_index)),
                )
                remaining = F.substr(body, F.least(length_or_index, F.length(body)) + 1)
            else:
                value = F.get(F.lit(list(symbols)), length_or_index)
                remaining = body
            df = df.withColumn(name, value)
        return df.where(all_not_null(*self.fields) & (F.length(remaining) == 0)).select(
            *passthrough_cols, *self.fields
        )

    def encode(self) -> Column:
        """Return an expression that serializes a row's field columns into a binary message."""
        parts = [F.lit(self._header)]
        for name, symbols in self.fields.items():
            if symbols is None:
                parts += [
                    _encode_varint(F.octet_length(name)),
                    F.col(name).cast("binary"),
                ]
            else:
                position = F.nullif(
                    F.array_position(F.lit(list(symbols)), F.col(name)), F.lit(0)
                )
                parts.append(_encode_varint(position - 1))
        return F.concat(*parts)


def _decode_varint(data: Column) -> Column:
    """Decode a leading zigzag varint into its ``value`` and byte ``width``. Negative or overflowing values are null."""
    octets = [
        decode_uint_be(F.substring(data, index + 1, 1))
        for index in range(_MAX_VARINT_BYTES)
    ]
    candidates = []
    for width in range(1, _MAX_VARINT_BYTES + 1):
        zigzag = sum(
            F.shiftleft(octet % _CONTINUATION_BIT, 7 * index)
            for index, octet in enumerate(octets[:width])
        )
        value = F.when(octets[0] % 2 == 0, F.shiftright(zigzag, 1).try_cast("int"))
        candidates.append(
            F.when(
                octets[width - 1] < _CONTINUATION_BIT,
                make_struct(value=value, width=F.lit(width)),
            )
        )
    return F.coalesce(*candidates)


def _encode_varint(unsigned_value: Column) -> Column:
    zigzag = unsigned_value.cast("long") * 2
    octets = []
    for index in range(_MAX_VARINT_BYTES):
        remaining = F.shiftright(zigzag, 7 * index)
        octet = F.unhex(
            F.lpad(
                F.hex(
                    F.when(remaining < _CONTINUATION_BIT, remaining).otherwise(
                        remaining % _CONTINUATION_BIT + _CONTINUATION_BIT
                    )
                ),
                2,
                "0",
            )
        )
        octets.append(
            F.when(remaining > 0, octet).otherwise(F.lit(b"")) if index else octet
        )
    return F.concat(*octets)

"""Strict parsing of JSON messages.

``from_json`` cannot distinguish a missing field from a null one, coerces numbers to strings and ignores
trailing content after the first value. These functions use variants, which preserve those distinctions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tidemill.functions.columns import ColumnLike, as_column


def parse_object(text: ColumnLike) -> Column:
    """Parse the text as a variant if it is exactly one JSON object, otherwise return null.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an array
    and followed by a sentinel: its own hash, which it cannot contain. The sentinel is the second
    element only if the text was a single value.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(array: Column) -> Column:
        return F.when(
            F.try_variant_get(array, "$[1]", "long") == sentinel,
            F.try_variant_get(array, "$[0]", "variant"),
        )

    return F.when(
        text.rlike(r"\A[ \t\n\r]*\{"), F.transform(F.array(wrapped), unwrap)[0]
    )


def has_field(document: ColumnLike, name: str) -> Column:
    """Check whether the object has the field, even if its value is null."""
    return F.try_variant_get(document, f'$["{name}"]', "variant").isNotNull()


def cast_variant(document: ColumnLike, data_type: DataType, path: str = "$") -> Column:
    """Cast a variant to the given schema. Missing fields and type mismatches become null."""
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                cast_variant(document, field.dataType, f'{path}["{field.name}"]').alias(
                    field.name
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, StringType):
        # Cast via binary to reject non-strings: any value casts to string, but only strings cast to binary.
        return F.try_variant_get(document, path, "binary").cast("string")
    return F.try_variant_get(document, path, data_type.simpleString())

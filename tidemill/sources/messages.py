"""Decode the JSON keys and values of a message log using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.columns import all_of, evaluate_once, make_struct
from tidemill.functions.json import has_field, parse_object, cast_variant
from tidemill.functions.text import decode_utf8


def decode_json_values(
    records_df: DataFrame, schema: str, strict: bool = False
) -> DataFrame:
    """Replace ``payload`` with a decoded ``value`` struct and an ``outcome`` column.

    The outcome is ``tombstone`` if the payload is null, ``malformed`` if it is not a single UTF-8 JSON object,
    ``incomplete`` if a top-level schema field is missing, and ``ok`` otherwise. If ``strict`` is set,
    a missing field fails the job.
    """
    value_schema = StructType.fromDDL(schema)
    document = F.col("_document")
    missing_field_error = F.raise_error(
        F.concat(
            F.lit(f"a message lacks one of {value_schema.names}: "), F.to_json(document)
        )
    )
    outcome = (
        F.when(F.col("payload").isNull(), "tombstone")
        .when(document.isNull(), "malformed")
        .when(all_of(has_field(document, name) for name in value_schema.names), "ok")
        .otherwise(missing_field_error if strict else "incomplete")
    )
    parsed_df = records_df.withColumn(
        "_document", evaluate_once(parse_object(decode_utf8("payload")))
    )
    decoded_df = parsed_df.withColumn(
        "_decoded",
        evaluate_once(
            make_struct(outcome=outcome, value=cast_variant(document, value_schema))
        ),
    )
    return decoded_df.select(*records_df.drop("payload").columns, "_decoded.*")


def decode_json_keys(records_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``msg_key`` with a decoded ``key`` struct, whose fields are null if the key is missing or malformed."""
    parsed_df = records_df.withColumn(
        "_document", evaluate_once(parse_object(decode_utf8("msg_key")))
    )
    return parsed_df.withColumn(
        "key", cast_variant("_document", StructType.fromDDL(schema))
    ).drop("msg_key", "_document")

"""Functions for splitting, validating and escaping text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column

# Escape sequences for characters that line-delimited files cannot store. No escape contains a
# second backslash, so sequential replacement is unambiguous for both escaping and unescaping.
_LINE_ESCAPES = (
    ("\\", r"\x5c"),
    ("\n", r"\n"),
    ("\r", r"\r"),
    ("\0", r"\0"),
    ("\ufeff", r"\ufeff"),
)

# Possessive quantifiers keep the regex engine from recursing on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def lower_case(text: ColumnLike) -> Column:
    """Convert to lowercase using Unicode case mapping, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnLike) -> Column:
    """Convert to uppercase using full Unicode case mapping, regardless of the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: ColumnLike) -> Column:
    """Lowercase the text and extract all sequences of ASCII letters, digits and underscores."""
    return F.regexp_extract_all(lower_case(text), F.lit("[a-z0-9_]+"), 0)


def tokens(text: ColumnLike) -> Column:
    """Tokenize the text on ASCII whitespace, without normalization."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\x0B\f\r]+"), 0)


def decode_utf8(data: ColumnLike) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def full_match_or_null(text: ColumnLike, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional minus sign if they fit ``data_type``. This is stricter than a plain cast."""
    return full_match_or_null(text, "-?[0-9]+").try_cast(data_type)


def parse_unsigned_int(text: ColumnLike) -> Column:
    """Parse one to nine ASCII digits, which always fit in a 32-bit integer."""
    return full_match_or_null(text, "[0-9]{1,9}").cast("int")


def split_exactly(text: ColumnLike, separator: str, num_fields: int) -> Column:
    """Split the text on ``separator``, returning null unless there are exactly ``num_fields`` fields."""
    fields = F.split(text, re.escape(separator))
    return F.when(F.size(fields) == num_fields, fields)


def parse_csv_fields(line: ColumnLike, num_fields: int) -> Column:
    """Parse a CSV line into an array, returning null unless it is well-formed with exactly ``num_fields`` fields.

    A field must either contain no double quotes or be fully quoted, with embedded quotes doubled. Empty
    fields become null. Spark's CSV reader would repair stray quotes instead of rejecting the line.
    """
    valid_line = full_match_or_null(line, ",".join([_CSV_FIELD] * num_fields))
    quoted_fields = F.regexp_extract_all(
        F.concat(valid_line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    raw_fields = F.when(as_column(line).contains('"'), quoted_fields).otherwise(
        split_exactly(line, ",", num_fields)
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )

    return F.transform(raw_fields, unquote)


def escape_line(text: ColumnLike) -> Column:
    """Escape text so it can be stored on a single line. ``unescape_line`` is the inverse."""
    escaped = as_column(text)
    for character, escape in _LINE_ESCAPES:
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return escaped


def unescape_line(text: ColumnLike) -> Column:
    unescaped = as_column(text)
    for character, escape in reversed(_LINE_ESCAPES):
        unescaped = F.replace(unescaped, F.lit(escape), F.lit(character))
    return unescaped


def pad_left(text: ColumnLike, width: int, padding: str) -> Column:
    """Left-pad to at least ``width`` characters. Unlike ``lpad``, this never truncates the text."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit(padding))


def encode_base64(text: ColumnLike) -> Column:
    """Encode the text's UTF-8 bytes as padded Base64, without the line breaks that ``base64`` inserts."""
    return F.replace(F.base64(as_column(text).cast("binary")), F.lit("\r\n"), F.lit(""))


def parse_name_value_pairs(text: ColumnLike, separator: str = ";") -> Column:
    """Parse text like ``a=1;b;a=2`` into an array of (name, value) structs.

    Duplicate names keep their last value. A name without ``=``, such as ``b``, gets a null value.
    """
    entries = F.array_remove(F.split(text, re.escape(separator)), "")
    pairs = F.transform(
        F.reverse(entries),
        lambda entry: F.struct(
            F.substring_index(entry, "=", 1).alias("name"),
            F.get(F.split(entry, "=", 2), 1).alias("value"),
        ),
    )

    def prepend_if_absent(acc: Column, pair: Column) -> Column:
        return F.when(F.array_contains(acc["name"], pair["name"]), acc).otherwise(
            F.array_prepend(acc, pair)
        )

    return F.aggregate(
        pairs,
        F.array().cast("array<struct<name:string,value:string>>"),
        prepend_if_absent,
    )


def md5_prefix(text: ColumnLike) -> Column:
    """Return the first 32 bits of the MD5 digest as an unsigned integer, which is reproducible outside Spark."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")

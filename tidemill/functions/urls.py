"""URL parsing functions. Unlike ``parse_url``, these accept the malformed URLs found in logs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike

_HOST_AND_PATH_PATTERN = r"\A[^?#]*?://([^/?#]*)([^?#]*)"
_QUERY_PATTERN = r"\A[^?#]*\?([^#]*)"


def _extract_group(text: ColumnLike, pattern: str, group: int) -> Column:
    """Extract a capture group from the first match. Return an empty string for an empty group and null for no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def url_host(url: ColumnLike) -> Column:
    """Extract the host (everything between ``://`` and the path), or null if the URL has no ``://``."""
    return _extract_group(url, _HOST_AND_PATH_PATTERN, 1)


def url_path(url: ColumnLike) -> Column:
    """Extract the path, excluding the query string and fragment, or null if the URL has no ``://``."""
    return _extract_group(url, _HOST_AND_PATH_PATTERN, 2)


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract the first value of a query parameter, without URL-decoding it."""
    return _extract_group(
        _extract_group(url, _QUERY_PATTERN, 1), rf"(?:\A|&){re.escape(name)}=([^&]*)", 1
    )

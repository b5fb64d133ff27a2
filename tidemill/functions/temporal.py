"""Date and time functions. Timestamps are ``timestamp_ntz`` and durations are integer milliseconds."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column
from tidemill.functions.text import full_match_or_null

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Maps percent-style format specifiers to the equivalent Spark datetime patterns.
_PERCENT_SPECIFIERS = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%i": "mm",
    "%s": "ss",
    "%f": "SSSSSS",
}


def epoch_ms(time: ColumnLike) -> Column:
    return F.unix_millis(as_column(time).cast("timestamp"))


def from_epoch_ms(milliseconds: ColumnLike) -> Column:
    return F.timestamp_millis(milliseconds).cast("timestamp_ntz")


def add_ms(time: ColumnLike, milliseconds: Column | int) -> Column:
    return from_epoch_ms(epoch_ms(time) + milliseconds)


def window_start(time: ColumnLike, size_ms: int, offset_ms: int = 0) -> Column:
    """Return the start of the tumbling window containing ``time``. Windows align to the epoch plus the offset."""
    if size_ms <= 0:
        raise ValueError(f"a window size must be positive, not {size_ms}")
    milliseconds = epoch_ms(time)
    return from_epoch_ms(
        milliseconds - F.pmod(milliseconds - offset_ms, F.lit(size_ms))
    )


def window_last_ms(start: ColumnLike, size_ms: int) -> Column:
    """Return the last millisecond of a window, which is the event time of its result."""
    return epoch_ms(start) + (size_ms - 1)


def parse_time(text: ColumnLike, separator: str = " ", suffix: str = "") -> Column:
    """Strictly parse ``yyyy-MM-dd<separator>HH:mm:ss[.SSS]<suffix>``, returning null if malformed or invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d{re.escape(separator)}\d\d:\d\d:\d\d(?:\.\d{{3}})?{re.escape(suffix)}"
    return F.left(
        full_match_or_null(text, pattern), F.length(text) - len(suffix)
    ).try_cast("timestamp_ntz")


def century(time: ColumnLike) -> Column:
    """Return the century: 20 for the year 2000 and 21 for 2001."""
    return F.ceil(F.year(time) / 100).cast("int")


def millennium(time: ColumnLike) -> Column:
    """Return the millennium: 2 for the year 2000 and 3 for 2001."""
    return F.ceil(F.year(time) / 1000).cast("int")


def floor_time(time: ColumnLike, unit: str) -> Column:
    """Truncate a timestamp to the start of its year, quarter, month, week, day, hour, minute or second."""
    return F.date_trunc(unit, time).cast("timestamp_ntz")


def ceil_time(time: ColumnLike, unit: str) -> Column:
    """Round a timestamp up to the start of the next unit, unless it is already on a unit boundary."""
    floor = floor_time(time, unit)
    return F.when(floor == as_column(time), floor).otherwise(
        F.timestamp_add(unit, F.lit(1), floor)
    )


def format_time(time: ColumnLike, time_format: str) -> Column:
    """Format a timestamp using ``%Y %m %d %H %i %s %f``. All other characters are treated as literals."""
    tokens = re.split("(" + "|".join(_PERCENT_SPECIFIERS) + ")", time_format)
    parts = [
        (
            F.date_format(time, _PERCENT_SPECIFIERS[token])
            if token in _PERCENT_SPECIFIERS
            else F.lit(token)
        )
        for token in tokens
    ]
    return F.when(as_column(time).isNotNull(), F.concat(*parts))

"""Column expressions and the output format shared by the warehouse reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.sources.formats import delimited_format

REPORT_FORMAT = delimited_format("|")


def revenue() -> Column:
    """Return a line item's extended price after discount."""
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


def start_of_day(day: str) -> Column:
    """Return midnight on ``day``, cast to the stored timestamp type to allow predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def in_period(time_col: str, first_day: str, day_after: str) -> Column:
    return (F.col(time_col) >= start_of_day(first_day)) & (
        F.col(time_col) < start_of_day(day_after)
    )


def in_year(time_col: str, year: int) -> Column:
    return in_period(time_col, f"{year}-01-01", f"{year + 1}-01-01")

"""Column selection by name, position or range, and struct flattening."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

ColumnRef = str | int
ColumnSelector = ColumnRef | tuple[ColumnRef, ColumnRef]
"""A column name, a 1-based position, or an inclusive range between two such references."""


def _resolve_column_names(
    df: DataFrame, selectors: tuple[ColumnSelector, ...]
) -> list[str]:
    columns = df.columns

    def resolve_position(ref: ColumnRef) -> int:
        if ref not in (columns if isinstance(ref, str) else range(1, len(columns) + 1)):
            raise ValueError(f"there is no column {ref!r} among {columns}")
        return columns.index(ref) + 1 if isinstance(ref, str) else ref

    names = []
    for selector in selectors:
        first, last = map(
            resolve_position,
            selector if isinstance(selector, tuple) else (selector, selector),
        )
        if first > last:
            raise ValueError(f"the range {selector} runs backwards")
        names += columns[first - 1 : last]
    return names


def select_columns(df: DataFrame, *selectors: ColumnSelector) -> DataFrame:
    return df.select(*_resolve_column_names(df, selectors))


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into top-level columns named after their field paths."""

    def iter_leaf_columns(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield value.alias(name)
            return
        for field in data_type:
            yield from iter_leaf_columns(
                value[field.name], f"{name}{separator}{field.name}", field.dataType
            )

    return df.select(
        *[
            leaf
            for column in df.schema
            for leaf in iter_leaf_columns(df[column.name], column.name, column.dataType)
        ]
    )

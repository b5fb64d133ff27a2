"""Run a Python state machine over each group's ordered rows.

Use this only for logic that window functions, chains and finite state machines cannot express. Rows are streamed in
Arrow batches and never all held in memory, but each group is processed by a single task, so reduce its size first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

OUTPUT = "output"

_IS_GROUP_START = "_opens_group"


@dataclass(frozen=True)
class StateMachine:
    """A state machine whose ``step(state, *inputs)`` returns the next state and the row's output (``None`` to skip).

    The initial state of each group is ``None``. ``output_type`` is a Spark SQL DDL type string.
    """

    step: Callable[..., tuple[Any, Any]]
    inputs: Sequence[str]
    output_type: str


def run_state_machine(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], machine: StateMachine
) -> DataFrame:
    """Return the rows for which the machine emits a value, with that value in the ``output`` column."""
    output_type = DataType.fromDDL(machine.output_type)
    arrow_type = to_arrow_type(output_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            outputs = []
            for is_group_start, *values in zip(
                *(
                    batch[name].to_pylist()
                    for name in (_IS_GROUP_START, *machine.inputs)
                ),
                strict=True,
            ):
                state, output = machine.step(None if is_group_start else state, *values)
                outputs.append(output)
            result = batch.drop_columns(_IS_GROUP_START).append_column(
                OUTPUT, pa.array(outputs, arrow_type)
            )
            yield result.filter(result[OUTPUT].is_valid())

    is_first = F.lag(F.lit(False), default=True).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    sorted_df = df.withColumn(_IS_GROUP_START, is_first).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.mapInArrow(
        process_batches,
        StructType([*df.schema.fields, StructField(OUTPUT, output_type)]),
    )

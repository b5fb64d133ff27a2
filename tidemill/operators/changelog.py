"""Changelog operators. Each row carries a sign: +1 for an addition and -1 for a retraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import explode_when
from tidemill.operators.ranges import explode_range

SIGN_COLUMN = "change_sign"
COPIES_COLUMN = "copies"


def as_additions(df: DataFrame) -> DataFrame:
    return df.withColumn(SIGN_COLUMN, F.lit(1))


def as_retractions(df: DataFrame) -> DataFrame:
    return df.withColumn(SIGN_COLUMN, F.lit(-1))


def retract_and_add(old: Column, new: Column) -> Column:
    """Return a generator expression that retracts the struct ``old`` and adds ``new``. A null struct emits no row."""
    return explode_when(
        (old.isNotNull(), old.withField(SIGN_COLUMN, F.lit(-1))),
        (new.isNotNull(), new.withField(SIGN_COLUMN, F.lit(1))),
    )


def consolidate_changes(changes_df: DataFrame) -> DataFrame:
    """Sum the signs of each distinct row into ``copies``, dropping rows whose changes cancel out."""
    value_cols = [column for column in changes_df.columns if column != SIGN_COLUMN]
    return (
        changes_df.groupBy(*value_cols)
        .agg(F.sum(SIGN_COLUMN).alias(COPIES_COLUMN))
        .where(F.col(COPIES_COLUMN) != 0)
    )


def apply_changes(changes_df: DataFrame) -> DataFrame:
    """Return the result of applying all changes to an empty table with no primary key."""
    return explode_range(
        consolidate_changes(changes_df),
        F.lit(1),
        F.col(COPIES_COLUMN),
        "_copy",
        spread=False,
    ).drop(COPIES_COLUMN, "_copy")


def compute_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the minimal changelog that turns ``old_df`` into ``new_df``. Both must have the same columns."""
    net_changes_df = consolidate_changes(
        as_retractions(old_df).unionByName(as_additions(new_df))
    ).withColumn(SIGN_COLUMN, F.signum(COPIES_COLUMN).cast("int"))
    return explode_range(
        net_changes_df, F.lit(1), F.abs(COPIES_COLUMN), "_copy", spread=False
    ).drop(COPIES_COLUMN, "_copy")

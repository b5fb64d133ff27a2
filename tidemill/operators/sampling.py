"""Deterministic random sampling that depends only on the seed and row IDs, not on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import seeded_integer, seeded_poisson, seeded_uniform
from tidemill.operators.ranking import top_n_per_key, top_n_rows
from tidemill.plans.sizing import get_min_slice_rows


def sample_fraction(
    df: DataFrame, id_col: str, fraction: float, seed: int, with_replacement: bool
) -> DataFrame:
    """Sample each row ``fraction`` times on average. Return the sampled rows with their counts in ``copies``."""
    if with_replacement:
        copies = seeded_poisson(seed, fraction, id_col)
    elif 0 <= fraction <= 1:
        copies = (seeded_uniform(seed, id_col) < fraction).cast("int")
    else:
        raise ValueError(
            f"without replacement a fraction lies between 0 and 1, unlike {fraction}"
        )
    return df.withColumn("copies", copies).where(F.col("copies") > 0)


def sample_size(
    df: DataFrame, id_col: str, size: int, seed: int, with_replacement: bool
) -> DataFrame:
    """Draw a sample of exactly ``size``. Without replacement, return all rows if there are fewer.

    Independent draws select a uniformly random set of rows. Sampling with replacement therefore only needs to
    generate multiplicities from the row count and join them to a sample without replacement, avoiding a row index.
    """
    sampled_df = _first(df, [seeded_uniform(seed, id_col), F.col(id_col)], size)
    if not with_replacement:
        return sampled_df.drop("_rank").withColumn("copies", F.lit(1))
    draws = df.sparkSession.range(size).groupBy(
        seeded_integer(seed, max(df.count(), 1), "id")
    )
    copies_df = draws.agg(
        F.min("id").alias("_draw"), F.count("*").cast("int").alias("copies")
    ).select("_draw", "copies")
    return sampled_df.join(_first(copies_df, [F.col("_draw")], size), "_rank").select(
        *df.columns, "copies"
    )


def _first(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    if n <= get_min_slice_rows(df.sparkSession):
        return top_n_rows(df, order_by, n, "_rank")
    return top_n_per_key(df, [], order_by, n, "_rank")

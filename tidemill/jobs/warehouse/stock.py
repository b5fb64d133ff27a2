"""Reports on supplier inventory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs.warehouse.terms import REPORT_FORMAT
from tidemill.sources.tables import read_table


def excess_stock_suppliers(
    spark: SparkSession,
    data_dir: str,
    *,
    nation: str = "NATION_3",
    part_prefix: str = "forest",
    year: int = 1994,
    output: str | None = None,
) -> DataFrame:
    """Find a nation's suppliers whose stock of a matching part exceeds half the quantity of it they shipped in a year."""
    records = read_table(spark, data_dir, "wholesale_records")
    partsupp_keys = ["partkey", "suppkey"]

    def select_records(kind: str) -> DataFrame:
        return records.where(F.col("kind") == kind).select(
            "record_key", *partsupp_keys, f"{kind}.*"
        )

    parts = (
        select_records("part")
        .where(F.col("p_name").startswith(part_prefix))
        .select(F.col("record_key").alias("partkey"))
    )
    line_items = select_records("lineitem").where(
        F.col("l_shipdate").between(date(year, 1, 1), date(year, 12, 31))
    )
    shipped_totals = line_items.groupBy(*partsupp_keys).agg(
        F.sum("l_quantity").alias("shipped")
    )
    stock_levels = (
        select_records("partsupp")
        .join(parts, "partkey", "semi")
        .groupBy(*partsupp_keys)
        .agg(F.max("ps_availqty").alias("stock"))
    )
    excess_stock = stock_levels.join(shipped_totals, partsupp_keys).where(
        F.col("stock") > F.col("shipped") / 2
    )

    nations = read_table(spark, data_dir, "nation").where(F.col("n_name") == nation)
    suppliers = select_records("supplier").join(
        nations, F.col("s_nationkey") == F.col("n_nationkey"), "semi"
    )
    supplier_details = suppliers.select(
        F.col("record_key").alias("s_suppkey"), "s_name", "s_address"
    )
    return REPORT_FORMAT.store(
        supplier_details.join(
            excess_stock, F.col("s_suppkey") == F.col("suppkey"), "semi"
        ),
        output,
    )

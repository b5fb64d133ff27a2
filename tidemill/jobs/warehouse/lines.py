"""Reports on line items and parts. Jobs given an ``output`` path write pipe-delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null, sum_or_zero
from tidemill.jobs.warehouse.terms import (
    REPORT_FORMAT,
    in_period,
    in_year,
    start_of_day,
    revenue,
)
from tidemill.operators.ranking import with_ranks
from tidemill.plans.lineage import materialize
from tidemill.sources.tables import read_table


def pricing_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = "1998-09-03",
    output: str | None = None,
) -> DataFrame:
    """Summarize quantities, prices and charges by return flag and status for line items shipped before a date."""
    shipped_items = read_table(spark, data_dir, "lineitem").where(
        F.col("l_shipdate") < start_of_day(before)
    )
    summary = shipped_items.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(revenue()).alias("sum_disc_price"),
        F.sum(revenue() * (1 + F.col("l_tax"))).alias("sum_charge"),
        F.avg("l_quantity").alias("avg_qty"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.avg("l_discount").alias("avg_disc"),
        F.count("*").alias("count_order"),
    )
    return REPORT_FORMAT.store(summary, output)


def discount_revenue_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 1995, output: str | None = None
) -> DataFrame:
    """Estimate a year's revenue increase from eliminating 5-7% discounts on small-quantity line items."""
    is_affected = (
        in_year("l_shipdate", year)
        & F.col("l_discount").between(0.05, 0.07)
        & (F.col("l_quantity") < 24)
    )
    forecast = (
        read_table(spark, data_dir, "lineitem")
        .where(is_affected)
        .agg(
            F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"),
            F.count("*").alias("line_count"),
        )
    )
    return REPORT_FORMAT.store(forecast, output)


def small_quantity_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = "Brand#23",
    years: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Estimate a brand's average yearly revenue from line items below 20% of their part's average quantity."""
    parts = read_table(spark, data_dir, "part").where(F.col("p_brand") == brand)
    line_items = read_table(spark, data_dir, "lineitem").where(
        all_not_null("l_quantity")
    )
    quantity = F.col("l_quantity")
    line_count = F.col("lines")
    quantity_histogram = materialize(
        line_items.join(parts, F.col("l_partkey") == F.col("p_partkey"), "semi")
        .groupBy("l_partkey", quantity)
        .agg(F.count("*").alias("lines"), F.sum("l_extendedprice").alias("price"))
    )
    part_totals = quantity_histogram.groupBy("l_partkey").agg(
        F.sum(quantity * line_count).alias("part_quantity"),
        F.sum(line_count).alias("part_lines"),
    )
    small_quantities = quantity_histogram.join(part_totals, "l_partkey").where(
        5 * quantity * F.col("part_lines") < F.col("part_quantity")
    )
    estimate = small_quantities.agg(
        (F.sum("price") / years).alias("avg_yearly"),
        sum_or_zero(line_count).alias("line_count"),
    )
    return REPORT_FORMAT.store(estimate, output)


def multi_supplier_unreturned_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2001-02-01",
    day_after: str = "2001-04-03",
) -> DataFrame:
    """Aggregate the line items shipped in a period for orders with multiple suppliers and no returns across all dates."""
    is_in_period = in_period("l_shipdate", first_day, day_after)
    order_stats = (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_orderkey")
        .agg(
            (F.min("l_suppkey") < F.max("l_suppkey")).alias("is_split"),
            F.count_if(F.col("l_returnflag") == "R").alias("returns"),
            F.count_if(is_in_period & all_not_null("l_suppkey")).alias("lines"),
            F.sum(
                F.when(
                    is_in_period & all_not_null("l_suppkey"), F.col("l_extendedprice")
                )
            ).alias("price"),
        )
    )
    return order_stats.where("is_split AND returns = 0 AND lines > 0").agg(
        F.count("*").alias("order_count"),
        sum_or_zero("lines").alias("line_count"),
        F.sum("price").alias("total_price"),
    )


def quantity_cube_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and variance of quantity over a flag/status cube and by ship year."""
    dimensions = flag, status, year = "l_returnflag", "l_linestatus", "ship_year"
    grouping_sets = {
        "flag_status": [flag, status],
        "flag": [flag],
        "status": [status],
        "year": [year],
        "total": [],
    }
    grouping_ids = {
        name: int(
            "".join("0" if column in group_cols else "1" for column in dimensions), 2
        )
        for name, group_cols in grouping_sets.items()
    }
    line_items = read_table(spark, data_dir, "lineitem").withColumn(
        year, F.year("l_shipdate")
    )
    aggs = {
        "line_count": F.count("*"),
        "mean_quantity": F.avg("l_quantity"),
        "sample_deviation": F.stddev_samp("l_quantity"),
        "population_variance": F.var_pop("l_quantity"),
    }
    grouped = line_items.groupingSets(list(grouping_sets.values()), *dimensions).agg(
        F.grouping_id().alias("id"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    grouping_name = F.coalesce(
        *[
            F.when(F.col("id") == grouping_id, name)
            for name, grouping_id in grouping_ids.items()
        ]
    )
    return grouped.select(grouping_name.alias("grouping_name"), *dimensions, *aggs)


def _read_lineitems_with_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").join(
        read_table(spark, data_dir, "part"), F.col("l_partkey") == F.col("p_partkey")
    )


def margin_rollup_rank(
    spark: SparkSession, data_dir: str, *, year: int = 2001
) -> DataFrame:
    """Roll up the net-to-gross revenue ratio by part type and brand, and rank each row within its parent by that ratio."""
    line_items = _read_lineitems_with_parts(spark, data_dir).where(
        in_year("l_shipdate", year)
        & (F.col("l_extendedprice") > 0)
        & all_not_null("l_discount")
    )
    brand_totals = line_items.groupBy("p_type", "p_brand").agg(
        F.sum(revenue()).alias("net"), F.sum("l_extendedprice").alias("gross")
    )
    margins = brand_totals.rollup("p_type", "p_brand").agg(
        (F.grouping("p_type") + F.grouping("p_brand"))
        .cast("int")
        .alias("hierarchy_level"),
        (F.sum("net") / F.sum("gross")).alias("margin"),
    )
    hierarchy = materialize(margins).withColumns(
        {
            "parent": F.when(F.col("hierarchy_level") == 0, F.col("p_type")),
            "node": F.struct("p_type", "p_brand"),
        }
    )
    ranked = with_ranks(
        hierarchy, ["hierarchy_level", "parent"], F.round("margin", 9), "node"
    )
    return ranked.select(
        "hierarchy_level",
        "p_type",
        "p_brand",
        "margin",
        F.col("rank_no").cast("int").alias("rank_in_parent"),
    )


def monthly_sales_outliers(
    spark: SparkSession, data_dir: str, *, year: int = 1999, deviation: float = 0.1
) -> DataFrame:
    """Find months where a type and brand's sales deviate from the year's monthly average, with previous and next sales."""
    is_in_padded_year = in_period(
        "l_shipdate", f"{year - 1}-12-01", f"{year + 1}-02-01"
    )
    line_items = _read_lineitems_with_parts(spark, data_dir).where(
        is_in_padded_year & all_not_null("p_type", "p_brand", "l_extendedprice")
    )
    month_no = ((F.year("l_shipdate") - year) * 12 + F.month("l_shipdate")).alias(
        "month_no"
    )
    monthly_sales = line_items.groupBy("p_type", "p_brand", month_no).agg(
        F.sum("l_extendedprice").alias("sum_sales")
    )

    # Each partition has at most 14 monthly rows, so a standard window function is safe from skew.
    brand_window = Window.partitionBy("p_type", "p_brand")
    sales = F.col("sum_sales")
    is_in_year = F.col("month_no").between(1, 12)
    monthly_stats = monthly_sales.withColumns(
        {
            "avg_monthly_sales": F.avg(F.when(is_in_year, sales)).over(brand_window),
            "previous_sales": F.lag(sales).over(brand_window.orderBy("month_no")),
            "next_sales": F.lead(sales).over(brand_window.orderBy("month_no")),
        }
    )
    avg_sales = F.col("avg_monthly_sales")
    return monthly_stats.where(
        is_in_year
        & all_not_null("previous_sales", "next_sales")
        & (avg_sales > 0)
        & (F.abs(sales - avg_sales) > deviation * avg_sales)
    )

"""Reports on customers, suppliers and orders. Jobs given an ``output`` path write pipe-delimited text.

No join hints are used: Spark broadcasts a side only if its measured size is small, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero, all_not_null
from tidemill.functions.temporal import ceil_time, century, floor_time, format_time
from tidemill.jobs.warehouse.terms import (
    REPORT_FORMAT,
    in_period,
    in_year,
    start_of_day,
    revenue,
)
from tidemill.operators.ranking import descending_sort_key, top_n_per_key
from tidemill.plans.lineage import SnapshotStore, materialize
from tidemill.sources.tables import read_table

_REVENUE_TOLERANCE = 0.00001


def _read_priced_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").where(
        all_not_null("l_extendedprice", "l_discount")
    )


def shipping_priority(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "BUILDING",
    day: str = "1995-03-15",
    count: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Find a market segment's top orders by revenue from line items ordered before ``day`` and shipped after it."""
    customers = read_table(spark, data_dir, "customer").where(
        F.col("c_mktsegment") == segment
    )
    orders = read_table(spark, data_dir, "orders").where(
        F.col("o_orderdate") < start_of_day(day)
    )
    unshipped_items = _read_priced_lineitems(spark, data_dir).where(
        F.col("l_shipdate") >= start_of_day(day) + F.expr("INTERVAL 1 DAY")
    )
    backlog = unshipped_items.join(
        orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "semi"),
        F.col("l_orderkey") == F.col("o_orderkey"),
    )
    totals = backlog.groupBy("l_orderkey", "o_orderdate", "o_orderpriority").agg(
        F.sum(revenue()).alias("revenue")
    )
    top_orders = totals.orderBy(F.desc("revenue"), "l_orderkey").limit(count)
    return REPORT_FORMAT.store(
        top_orders.select("l_orderkey", "revenue", "o_orderdate", "o_orderpriority"),
        output,
    )


def local_supplier_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "ASIA",
    year: int = 1996,
    output: str | None = None,
) -> DataFrame:
    """Sum a year's revenue by nation within a region, for line items whose customer and supplier are in the same nation."""
    regions = read_table(spark, data_dir, "region").where(F.col("r_name") == region)
    nations = read_table(spark, data_dir, "nation").join(
        regions, F.col("n_regionkey") == F.col("r_regionkey"), "semi"
    )
    customers = read_table(spark, data_dir, "customer").join(
        nations, F.col("c_nationkey") == F.col("n_nationkey"), "semi"
    )
    suppliers = read_table(spark, data_dir, "supplier").join(
        nations, F.col("s_nationkey") == F.col("n_nationkey")
    )
    orders = read_table(spark, data_dir, "orders").where(in_year("o_orderdate", year))
    local_sales = (
        _read_priced_lineitems(spark, data_dir)
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(
            orders.join(customers, F.col("o_custkey") == F.col("c_custkey")),
            F.col("l_orderkey") == F.col("o_orderkey"),
        )
        .where(F.col("c_nationkey") == F.col("s_nationkey"))
    )
    return REPORT_FORMAT.store(
        local_sales.groupBy("n_name").agg(F.sum(revenue()).alias("revenue")), output
    )


def top_supplier(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "1996-01-01",
    day_after: str = "1996-04-01",
    output: str | None = None,
) -> DataFrame:
    """Find the supplier with the highest revenue in a period, including ties."""
    line_items = _read_priced_lineitems(spark, data_dir).where(
        all_not_null("l_suppkey") & in_period("l_shipdate", first_day, day_after)
    )
    supplier_revenue = line_items.groupBy(F.col("l_suppkey").alias("s_suppkey")).agg(
        F.sum(revenue()).alias("total_revenue")
    )
    totals, metrics = SnapshotStore().save(
        supplier_revenue, highest=F.max("total_revenue")
    )
    top_totals = totals.where(
        F.col("total_revenue") >= F.lit(metrics["highest"]) - _REVENUE_TOLERANCE
    )
    top_suppliers = read_table(spark, data_dir, "supplier").join(
        top_totals, "s_suppkey"
    )
    return REPORT_FORMAT.store(
        top_suppliers.select("s_suppkey", "s_name", "total_revenue"), output
    )


def customer_order_distribution(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count customers by their number of orders with a specified priority, including customers with none."""
    orders = read_table(spark, data_dir, "orders").where(
        ~F.col("o_orderpriority").like("%NOT%SPECIFIED%")
    )
    order_counts = orders.groupBy(F.col("o_custkey").alias("c_custkey")).count()
    customers = read_table(spark, data_dir, "customer").join(
        order_counts, "c_custkey", "left"
    )
    distribution = customers.groupBy(or_zero("count").alias("c_count")).agg(
        F.count("*").alias("custdist")
    )
    return REPORT_FORMAT.store(distribution, output)


def large_volume_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    quantity_above: float = 300,
    count: int = 100,
    output: str | None = None,
) -> DataFrame:
    """List the highest-value orders whose total quantity exceeds ``quantity_above``, with their customers."""
    line_items = read_table(spark, data_dir, "lineitem")
    quantities = line_items.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum("l_quantity").alias("total_quantity")
    )
    large_orders = read_table(spark, data_dir, "orders").join(
        quantities.where(F.col("total_quantity") > quantity_above), "o_orderkey"
    )
    customer_orders = large_orders.join(
        read_table(spark, data_dir, "customer"),
        F.col("o_custkey") == F.col("c_custkey"),
    )
    top_orders = customer_orders.orderBy(
        F.desc_nulls_last("o_totalprice"), F.asc_nulls_last("o_orderdate"), "o_orderkey"
    ).limit(count)
    report = top_orders.select(
        "o_orderkey",
        "c_custkey",
        "c_name",
        "o_orderdate",
        "o_totalprice",
        "total_quantity",
    )
    return REPORT_FORMAT.store(report, output)


def dormant_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2001-01-01",
    output: str | None = None,
) -> DataFrame:
    """Count, per nation, the customers with a balance above the average positive balance and no recent orders.

    ``certain_count`` follows SQL ``NOT IN`` semantics: it is zero if any recent order has a null customer key.
    """
    customers = read_table(spark, data_dir, "customer")
    balance = F.col("c_acctbal")
    recent_orders = read_table(spark, data_dir, "orders").where(
        F.col("o_orderdate") >= start_of_day(since)
    )
    active_customers = materialize(
        recent_orders.select(F.col("o_custkey").alias("c_custkey")).distinct()
    )
    high_balance_customers = customers.where(
        balance > customers.where(balance > 0).agg(F.avg(balance)).scalar()
    )
    nation_totals = (
        high_balance_customers.join(active_customers, "c_custkey", "anti")
        .groupBy("c_nationkey")
        .agg(F.count("*").alias("numcust"), F.sum(balance).alias("totacctbal"))
    )
    null_key_count = active_customers.agg(
        F.count_if(F.col("c_custkey").isNull())
    ).scalar()
    certain_count = F.when(null_key_count > 0, 0).otherwise(F.col("numcust"))
    return REPORT_FORMAT.store(
        nation_totals.withColumn("certain_count", certain_count), output
    )


def top_orders_per_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    default_limit: int = 2,
    high_balance_limit: int = 5,
    balance_above: float = 5000,
) -> DataFrame:
    """Return each customer's top orders by total price, with a separate limit for high-balance customers."""
    orders = read_table(spark, data_dir, "orders").where(
        all_not_null("o_custkey", "o_totalprice")
    )
    sort_keys = [descending_sort_key(orders, "o_totalprice"), F.col("o_orderkey")]
    top_orders = top_n_per_key(
        orders,
        ["o_custkey"],
        sort_keys,
        max(default_limit, high_balance_limit),
        "rank_no",
    )
    customer_orders = top_orders.join(
        read_table(spark, data_dir, "customer"),
        F.col("o_custkey") == F.col("c_custkey"),
    )
    max_rank = F.when(F.col("c_acctbal") > balance_above, high_balance_limit).otherwise(
        default_limit
    )
    return customer_orders.where(F.col("rank_no") <= max_rank).select(
        "c_custkey", "rank_no", "o_orderkey", "o_totalprice"
    )


def order_time_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, month boundaries and a due time (one month and 36.5 hours later) from each order date."""
    order_date = F.col("o_orderdate")
    due_at = (
        order_date + F.expr("INTERVAL 1 MONTH") + F.expr("INTERVAL 36 HOURS 30 MINUTES")
    )
    return read_table(spark, data_dir, "orders").select(
        "o_orderkey",
        century(order_date).alias("century_no"),
        F.quarter(order_date).alias("quarter_no"),
        F.weekofyear(order_date).alias("iso_week"),
        F.dayofyear(order_date).alias("day_of_year"),
        F.dayofweek(order_date).alias("day_of_week"),
        floor_time(order_date, "month").alias("month_floor"),
        ceil_time(order_date, "month").alias("month_ceil"),
        due_at.alias("due_at"),
        format_time(due_at, "%d.%m.%Y %H:%i:%s").alias("due_text"),
    )

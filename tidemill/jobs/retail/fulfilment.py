"""Stock shortfall and returns reports. Facts are pre-aggregated to avoid row explosion in many-to-many joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.jobs.retail.star import StarSchema, money
from tidemill.jobs.warehouse.terms import REPORT_FORMAT


def stock_shortfall_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 1999,
    slow_days: int = 5,
    marital_status: str = "D",
    buy_potential: str = ">10000",
    output: str | None = None,
) -> DataFrame:
    """Count a customer segment's slow-shipping catalog line items that exceeded a warehouse's stock in the sale week.

    A line item is counted once per inventory record it exceeds. Counts are split into promoted and non-promoted.
    """
    star = StarSchema(spark, data_dir)
    item_week_keys = ["item_sk", "d_week_seq"]
    sales = star.sales("catalog")
    sales = star.restrict(
        sales,
        "cdemo_sk",
        "customer_demographics",
        F.col("cd_marital_status") == marital_status,
    )
    sales = star.restrict(
        sales,
        "hdemo_sk",
        "household_demographics",
        F.col("hd_buy_potential") == buy_potential,
    )
    sold_dates = star.dimension("date_dim", "sold_date_sk").where(
        F.col("d_year") == year
    )
    ship_dates = star.dimension("date_dim", "ship_date_sk").select(
        "ship_date_sk", F.col("d_date").alias("shipped_on")
    )
    promotions = star.dimension("promotion", "promo_sk").select(
        "promo_sk", F.lit(True).alias("promoted")
    )
    sales_with_dates = sales.join(sold_dates, "sold_date_sk").join(
        ship_dates, "ship_date_sk"
    )
    slow_shipments = sales_with_dates.where(
        F.datediff("shipped_on", "d_date") > slow_days
    )
    demand = slow_shipments.join(promotions, "promo_sk", "left").groupBy(
        *item_week_keys, "quantity"
    )
    demand = demand.agg(
        F.count("*").alias("lines"), F.count("promoted").alias("promoted")
    )

    inventory_dates = star.dimension("date_dim", "inv_date_sk").join(
        sold_dates.select("d_week_seq"), "d_week_seq", "semi"
    )
    warehouses = star.dimension("warehouse", "inv_warehouse_sk")
    inventory = star.inventory.withColumnRenamed("inv_item_sk", "item_sk").join(
        inventory_dates, "inv_date_sk"
    )
    stock_levels = inventory.join(warehouses, "inv_warehouse_sk").groupBy(
        *item_week_keys, "w_warehouse_name", "inv_quantity_on_hand"
    )
    shortfalls = demand.join(stock_levels.count(), item_week_keys).where(
        F.col("inv_quantity_on_hand") < F.col("quantity")
    )

    total_count, promo_count = (
        F.sum(F.col(name) * F.col("count")) for name in ("lines", "promoted")
    )
    enriched_df = shortfalls.join(star.dimension("item", "item_sk"), "item_sk")
    grouped = enriched_df.groupBy("i_item_desc", "w_warehouse_name", "d_week_seq")
    aggregations = (
        (total_count - promo_count).alias("no_promo_count"),
        promo_count.alias("promo_count"),
        total_count.alias("total_count"),
    )
    return REPORT_FORMAT.store(grouped.agg(*aggregations), output)


def return_repurchase_chains(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2001,
    month: int = 4,
    last_month: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Sum profit and loss per item and store for items a customer bought in store, returned, and ordered by catalog.

    The store sale must fall in ``month``, and the return and catalog order between ``month`` and ``last_month``.
    Every matching combination of the three contributes to the totals.
    """
    star = StarSchema(spark, data_dir)
    customer_item_keys = ["customer_sk", "item_sk"]

    def aggregate_facts(
        facts: DataFrame,
        date_key: str,
        end_month: int,
        keys: list[str],
        amount_col: str,
        measure: str,
    ) -> DataFrame:
        in_period = (F.col("d_year") == year) & F.col("d_moy").between(month, end_month)
        grouped = star.restrict(
            facts.where(all_not_null(*keys)), date_key, "date_dim", in_period
        ).groupBy(*keys)
        return grouped.agg(
            F.sum(amount_col).alias(measure), F.count("*").alias(f"{measure}_lines")
        )

    measures = ("store_sales_profit", "store_returns_loss", "catalog_sales_profit")
    order_keys = [*customer_item_keys, "order_number"]
    store_sales = aggregate_facts(
        star.sales("store"),
        "sold_date_sk",
        month,
        [*order_keys, "store_sk"],
        "net_profit",
        measures[0],
    )
    store_returns = aggregate_facts(
        star.returns("store"),
        "returned_date_sk",
        last_month,
        order_keys,
        "net_loss",
        measures[1],
    )
    catalog_sales = aggregate_facts(
        star.sales("catalog"),
        "sold_date_sk",
        last_month,
        customer_item_keys,
        "net_profit",
        measures[2],
    )
    repurchases = store_sales.join(store_returns, order_keys).join(
        catalog_sales, customer_item_keys
    )
    items = star.dimension("item", "item_sk")
    stores = star.dimension("store", "store_sk")
    enriched_df = repurchases.join(items, "item_sk").join(stores, "store_sk")

    aggregations = []
    for measure in measures:
        line_count_a, line_count_b = (
            F.col(f"{other_measure}_lines")
            for other_measure in measures
            if other_measure != measure
        )
        aggregations.append(
            money(F.sum(F.col(measure) * line_count_a * line_count_b)).alias(measure)
        )
    by_item_and_store = enriched_df.groupBy(
        "i_item_id", "i_item_desc", "s_store_id", "s_store_name"
    )
    return REPORT_FORMAT.store(by_item_and_store.agg(*aggregations), output)

"""Reports comparing the three sales channels. Facts are pre-aggregated by key before joining growing dimensions."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of, all_not_null, sum_or_zero
from tidemill.jobs.retail.star import CHANNELS, StarSchema, money
from tidemill.jobs.warehouse.terms import REPORT_FORMAT
from tidemill.plans.lineage import materialize

# Maps each channel to its (outlet dimension, foreign key, business key).
_OUTLET_DIMENSIONS = {
    "store": ("store", "store_sk", "s_store_id"),
    "catalog": ("catalog_page", "catalog_page_sk", "cp_catalog_page_id"),
    "web": ("web_site", "web_site_sk", "web_site_id"),
}
_PRODUCT_FAMILY_KEYS = ("i_brand_id", "i_class_id", "i_category_id")


def _roll_up(rows: DataFrame, levels: list[str], **aggregations: Column) -> DataFrame:
    hierarchy_level = F.bit_count(F.grouping_id()).alias("hierarchy_level")
    rollup_df = rows.rollup(*levels).agg(
        hierarchy_level, *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return rollup_df.select("hierarchy_level", *levels, *aggregations)


def channel_profit_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2000-08-23",
    last_day: str = "2000-09-06",
    output: str | None = None,
) -> DataFrame:
    """Report a period's sales, returns and profit per outlet, per channel and overall.

    Web returns have no site key, so each is counted once per sale with the same order and item, under that sale's site.
    """
    star = StarSchema(spark, data_dir)
    line_keys = ["order_number", "item_sk"]
    in_period = F.col("d_date").between(
        date.fromisoformat(first_day), date.fromisoformat(last_day)
    )
    outlet_key = F.coalesce(
        *[
            F.when(F.col("channel") == name, F.col(key))
            for name, (_, key, _) in _OUTLET_DIMENSIONS.items()
        ]
    )

    def get_period_returns(*channels: str) -> DataFrame:
        return star.restrict(
            star.returns(*channels), "returned_date_sk", "date_dim", in_period
        )

    def to_ledger_entries(rows: DataFrame, **amounts: Column) -> DataFrame:
        return rows.withColumns(amounts).select(
            "channel", outlet_key.alias("outlet_sk"), *amounts
        )

    web_sale_counts = star.sales("web").groupBy(*line_keys, "web_site_sk").count()
    return_aggs = [F.sum(name).alias(name) for name in ("return_amt", "net_loss")]
    web_returns = (
        get_period_returns("web")
        .groupBy("channel", *line_keys)
        .agg(*return_aggs)
        .join(web_sale_counts, line_keys)
    )
    returns = (
        get_period_returns("store", "catalog")
        .withColumn("count", F.lit(1))
        .unionByName(web_returns, allowMissingColumns=True)
    )
    sales = star.restrict(star.sales(), "sold_date_sk", "date_dim", in_period)
    multiplicity = F.col("count")
    ledger = to_ledger_entries(
        sales, sales=F.col("ext_sales_price"), profit=F.col("net_profit")
    ).unionByName(
        to_ledger_entries(
            returns,
            returned=multiplicity * F.col("return_amt"),
            profit=-multiplicity * F.col("net_loss"),
        ),
        allowMissingColumns=True,
    )

    aggregations = {
        name: money(sum_or_zero(name)) for name in ("sales", "returned", "profit")
    }
    outlet_totals = ledger.groupBy("channel", "outlet_sk").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    outlet_columns = "channel", "outlet_sk", "outlet_id"
    outlet_dims = [
        star.dimension(kind, "outlet_sk")
        .select(F.lit(name), "outlet_sk", business_key)
        .toDF(*outlet_columns)
        for name, (kind, _, business_key) in _OUTLET_DIMENSIONS.items()
    ]
    enriched_df = outlet_totals.join(
        reduce(DataFrame.union, outlet_dims), ["channel", "outlet_sk"]
    )
    return REPORT_FORMAT.store(
        _roll_up(enriched_df, ["channel", "outlet_id"], **aggregations), output
    )


def cross_channel_bestsellers(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2001,
    month: int = 11,
    years: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Roll up one month's sales of the best-selling product families sold in all channels over ``years`` years.

    A family is a brand, class and category. It qualifies in a channel if its sales for the month exceed the
    average line item value.
    """
    star = StarSchema(spark, data_dir)
    line_value = F.col("quantity") * F.col("list_price")
    dates = star.dimension("date_dim", "sold_date_sk").where(
        F.col("d_year").between(year - years + 1, year)
    )
    in_month = ((F.col("d_year") == year) & (F.col("d_moy") == month)).alias("in_month")
    aggregations = {
        "sales": F.sum(line_value),
        "valued": F.count(line_value),
        "line_count": F.count("*"),
    }
    per_item = (
        star.sales().join(dates, "sold_date_sk").groupBy("channel", "item_sk", in_month)
    )
    per_item = per_item.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    enriched_df = per_item.join(star.dimension("item", "item_sk"), "item_sk", "left")
    per_family = enriched_df.groupBy("channel", *_PRODUCT_FAMILY_KEYS, "in_month")
    family_totals = materialize(
        per_family.agg(*[F.sum(name).alias(name) for name in aggregations])
    )

    channel_counts = (
        family_totals.where(all_not_null(*_PRODUCT_FAMILY_KEYS))
        .groupBy(*_PRODUCT_FAMILY_KEYS)
        .agg(F.count_distinct("channel").alias("channels"))
    )
    cross_channel_families = channel_counts.where(F.col("channels") == len(CHANNELS))
    total_sales, non_null_count = (
        family_totals.agg(F.sum(name)).scalar() for name in ("sales", "valued")
    )
    bestsellers = family_totals.where(
        F.col("in_month") & (money("sales") * non_null_count > total_sales)
    ).join(cross_channel_families, list(_PRODUCT_FAMILY_KEYS), "semi")
    rollup_df = _roll_up(
        bestsellers,
        ["channel", *_PRODUCT_FAMILY_KEYS],
        sales=money(F.sum("sales")),
        line_count=F.sum("line_count"),
    )
    return REPORT_FORMAT.store(rollup_df, output)


def customer_channel_growth(
    spark: SparkSession, data_dir: str, *, year: int = 2002, output: str | None = None
) -> DataFrame:
    """Find customers whose catalog sales grew faster year over year than both their store and web sales.

    Growth is the ratio to the previous year's total, which must be positive. Ratios are compared exactly.
    """
    star = StarSchema(spark, data_dir)
    dates = star.dimension("date_dim", "sold_date_sk").where(
        F.col("d_year").between(year - 1, year)
    )
    # A line's value is the mean of its margin and price. The division by 2 is omitted because it cancels in a ratio.
    line_value = (
        F.col("ext_list_price")
        - F.col("ext_wholesale_cost")
        - F.col("ext_discount_amt")
        + F.col("ext_sales_price")
    )
    prior_totals, current_totals = (
        {
            name: F.sum(
                F.when(
                    (F.col("channel") == name) & (F.col("d_year") == sales_year),
                    line_value,
                )
            )
            for name in CHANNELS
        }
        for sales_year in (year - 1, year)
    )
    growth_ratios = {
        f"{name}_growth": F.try_divide(
            current_totals[name].cast("double"), prior_totals[name]
        )
        for name in CHANNELS
    }
    has_positive_baseline = all_of(prior_totals[name] > 0 for name in CHANNELS)
    catalog_grew_fastest = all_of(
        current_totals["catalog"] * prior_totals[name]
        > current_totals[name] * prior_totals["catalog"]
        for name in ("store", "web")
    )

    sales = star.sales().where(all_not_null("customer_sk")).join(dates, "sold_date_sk")
    customer_growth = sales.groupBy(F.col("customer_sk").alias("c_customer_sk")).agg(
        (has_positive_baseline & catalog_grew_fastest).alias("chosen"),
        *[ratio.alias(name) for name, ratio in growth_ratios.items()],
    )
    enriched_df = customer_growth.where("chosen").join(
        star.dimension("customer", "c_customer_sk"), "c_customer_sk"
    )
    customer_columns = (
        "c_customer_sk",
        "c_customer_id",
        "c_first_name",
        "c_last_name",
        "c_preferred_cust_flag",
    )
    return REPORT_FORMAT.store(
        enriched_df.select(*customer_columns, *growth_ratios), output
    )

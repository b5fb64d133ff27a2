"""Schemas for the wholesale records and the retail star schema.

Multiple record or dimension types share one table. The ``kind`` discriminator column names the struct
that holds each row's fields.
"""

from __future__ import annotations

from collections.abc import Mapping

_MONEY_TYPE = "decimal(7,2)"


def _columns(**names_by_type: str) -> str:
    return ", ".join(
        f"{name} {_MONEY_TYPE if data_type == 'money' else data_type}"
        for data_type, names in names_by_type.items()
        for name in names.split()
    )


def _address_ddl(prefix: str) -> str:
    suffixes = "street_number street_name street_type suite_number city county state zip country".split()
    return _columns(
        string=" ".join(f"{prefix}_{suffix}" for suffix in suffixes),
        money=f"{prefix}_gmt_offset",
    )


def _structs_ddl(schemas_by_kind: Mapping[str, str]) -> str:
    return ", ".join(
        f"{kind} struct<{fields}>" for kind, fields in schemas_by_kind.items()
    )


WHOLESALE_RECORD_SCHEMAS = {
    "part": _columns(
        string="p_name p_mfgr p_brand p_type p_container p_comment",
        int="p_size",
        double="p_retailprice",
    ),
    "supplier": _columns(
        string="s_name s_address s_phone s_comment",
        long="s_nationkey",
        double="s_acctbal",
    ),
    "partsupp": _columns(
        int="ps_availqty", double="ps_supplycost", string="ps_comment"
    ),
    "customer": _columns(
        string="c_name c_address c_phone c_mktsegment c_comment",
        long="c_nationkey",
        double="c_acctbal",
    ),
    "lineitem": _columns(
        int="l_linenumber",
        double="l_quantity l_extendedprice l_discount l_tax",
        date="l_shipdate l_commitdate l_receiptdate",
        string="l_returnflag l_linestatus l_shipinstruct l_shipmode l_comment",
    ),
    "orders": _columns(
        string="o_orderstatus o_orderpriority o_clerk o_comment",
        double="o_totalprice",
        date="o_orderdate",
        int="o_shippriority",
    ),
}

DIMENSION_SCHEMAS = {
    "date_dim": _columns(
        date="d_date",
        int="d_year d_qoy d_moy d_dom d_dow d_month_seq d_week_seq",
        string="d_day_name d_quarter_name",
    ),
    "time_dim": _columns(int="t_time t_hour t_minute", string="t_meal_time"),
    "item": _columns(
        string="i_item_id i_item_desc i_product_name i_category i_class i_brand i_manufact i_color i_size i_units",
        int="i_category_id i_class_id i_brand_id i_manufact_id i_manager_id",
        money="i_current_price i_wholesale_cost",
    ),
    "customer": _columns(
        string="c_customer_id c_salutation c_first_name c_last_name c_preferred_cust_flag c_birth_country c_login"
        " c_email_address",
        int="c_birth_day c_birth_month c_birth_year",
    ),
    "customer_address": f"ca_location_type string, {_address_ddl('ca')}",
    "customer_demographics": _columns(
        string="cd_gender cd_marital_status cd_education_status cd_credit_rating",
        int="cd_purchase_estimate cd_dep_count cd_dep_employed_count cd_dep_college_count",
    ),
    "household_demographics": _columns(
        string="hd_buy_potential", int="hd_dep_count hd_vehicle_count"
    ),
    "income_band": _columns(int="ib_lower_bound ib_upper_bound"),
    "store": f"{_address_ddl('s')}, "
    + _columns(
        string="s_store_id s_store_name s_company_name",
        int="s_company_id s_market_id s_number_employees",
    ),
    "warehouse": f"w_warehouse_name string, w_warehouse_sq_ft int, {_address_ddl('w')}",
    "call_center": _columns(string="cc_call_center_id cc_name cc_manager cc_county"),
    "catalog_page": "cp_catalog_page_id string",
    "web_site": _columns(string="web_site_id web_name web_company_name"),
    "web_page": "wp_char_count int",
    "promotion": _columns(
        string="p_channel_dmail p_channel_email p_channel_event p_channel_tv"
    ),
    "reason": "r_reason_desc string",
    "ship_mode": _columns(string="sm_type sm_carrier"),
}

# Foreign keys between dimensions, stored as top-level columns alongside the structs.
DIMENSION_FOREIGN_KEYS = {
    "household_demographics": "hd_income_band_sk",
    "customer": "c_current_cdemo_sk c_current_hdemo_sk c_current_addr_sk c_first_sales_date_sk c_first_shipto_date_sk"
    " c_last_review_date_sk",
}

# Columns common to all retail line items, followed by those populated only for sales or only for returns.
_LINE_ITEM_SCHEMA = _columns(
    long="order_number item_sk customer_sk cdemo_sk hdemo_sk addr_sk store_sk call_center_sk catalog_page_sk"
    " web_page_sk",
    string="channel",
    boolean="is_return",
)
SALE_SCHEMA = _columns(
    long="sold_date_sk sold_time_sk promo_sk web_site_sk warehouse_sk"
    " ship_customer_sk ship_cdemo_sk ship_hdemo_sk ship_addr_sk ship_date_sk ship_mode_sk",
    int="quantity",
    money="wholesale_cost list_price sales_price ext_wholesale_cost ext_list_price ext_sales_price"
    " ext_discount_amt ext_tax coupon_amt net_paid net_profit net_paid_inc_tax ext_ship_cost",
)
RETURN_SCHEMA = _columns(
    long="returned_date_sk reason_sk refunded_customer_sk refunded_cdemo_sk refunded_hdemo_sk refunded_addr_sk",
    int="return_quantity",
    money="return_amt return_amt_inc_tax fee refunded_cash reversed_charge store_credit net_loss",
)

MULTI_RECORD_SCHEMAS = {
    "wholesale_records": _columns(
        long="record_key partkey suppkey orderkey custkey", string="kind"
    )
    + f", {_structs_ddl(WHOLESALE_RECORD_SCHEMAS)}",
    "retail_dimensions": _columns(
        long=" ".join(["dim_sk", *DIMENSION_FOREIGN_KEYS.values()]), string="kind"
    )
    + f", {_structs_ddl(DIMENSION_SCHEMAS)}",
    "retail_inventory": _columns(
        long="inv_item_sk inv_warehouse_sk inv_date_sk", int="inv_quantity_on_hand"
    ),
    "retail_lines": f"{_LINE_ITEM_SCHEMA}, {SALE_SCHEMA}, {RETURN_SCHEMA}",
}

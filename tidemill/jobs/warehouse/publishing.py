"""Publish warehouse data to the catalog for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.projection import select_columns
from tidemill.sources import catalog
from tidemill.sources.tables import read_table

_COMPUTED_COLUMNS = {
    "ship_year": "year(l_shipdate)",
    "net_price": "l_extendedprice * (1 - l_discount)",
}

_SIZE_CLASS_FUNCTION_SQL = """
    CREATE OR REPLACE FUNCTION {database}.size_class(quantity DOUBLE) RETURNS STRING
    RETURN CASE WHEN quantity < 10 THEN 'small' WHEN quantity < 30 THEN 'medium' WHEN quantity >= 30 THEN 'large' END
"""

_SALES_BY_SIZE_VIEW_SQL = """
    CREATE OR REPLACE VIEW {database}.sales_by_size AS
    SELECT ship_year, size_class, count(*) AS line_count, sum(net_price) AS net_total
    FROM (SELECT ship_year, net_price, {database}.size_class(l_quantity) AS size_class FROM {database}.shipped_lines)
    GROUP BY ship_year, size_class
"""


def catalog_view_report(
    spark: SparkSession, data_dir: str, *, database: str = "reporting"
) -> DataFrame:
    """Publish a line item table with computed columns, a SQL function that classifies quantities, and a view using both.

    Data is loaded into a staging table that is then renamed, so a rerun replaces the table without duplicating rows.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    line_items = select_columns(
        read_table(spark, data_dir, "lineitem"),
        ("l_orderkey", "l_discount"),
        ("l_returnflag", "l_shipdate"),
    )
    staging_table = f"{database}.shipped_lines_loading"
    catalog.create_database(spark, database)
    catalog.create_table(staging_table, line_items, _COMPUTED_COLUMNS)
    catalog.insert_into_table(line_items, staging_table)
    catalog.rename_table(spark, staging_table, f"{database}.shipped_lines")
    spark.sql(_SIZE_CLASS_FUNCTION_SQL.format(database=database))
    spark.sql(_SALES_BY_SIZE_VIEW_SQL.format(database=database))
    return spark.table(f"{database}.sales_by_size")

"""Manage tables in the session catalog. All tables are external, so dropping one never deletes its data files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.storage import SharedPath, new_scratch_path

_COMPUTED_PROPERTY_PREFIX = "tidemill.computed."


def create_database(spark: SparkSession, name: str) -> None:
    location = new_scratch_path(spark, "database").qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {_quote_sql_string(location)}",
        args={"name": name},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raises for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def register_table(
    name: str, template_df: DataFrame, location: SharedPath
) -> DataFrame:
    """Register the Parquet files at ``location`` as the external table ``name``, replacing any existing entry."""
    drop_table(template_df.sparkSession, name)
    template_df.sparkSession.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({template_df.schema.toNullable().toDDL()})"
        f" USING parquet LOCATION {_quote_sql_string(location.qualified())}",
        args={"name": name},
    )
    return template_df.sparkSession.table(name)


def create_table(
    name: str, template_df: DataFrame, computed_cols: Mapping[str, str]
) -> None:
    """Create an empty table with the schema of ``template_df`` plus computed columns defined by SQL expressions.

    Spark's file-based tables do not support generated columns, so the expressions are stored as table
    properties and evaluated by ``insert_into_table``.
    """
    spark = template_df.sparkSession
    extended_df = template_df.withColumns(
        {column: F.expr(expression) for column, expression in computed_cols.items()}
    )
    register_table(name, extended_df, new_scratch_path(spark, "table"))
    for column, expression in computed_cols.items():
        property_sql = f"{_quote_sql_string(_COMPUTED_PROPERTY_PREFIX + column)} = {_quote_sql_string(expression)}"
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({property_sql})",
            args={"name": name},
        )


def insert_into_table(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name and populating the computed columns."""
    spark = df.sparkSession
    properties = spark.sql(
        "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}
    ).collect()
    computed_cols = {
        key.removeprefix(_COMPUTED_PROPERTY_PREFIX): F.expr(value)
        for key, value in properties
        if key.startswith(_COMPUTED_PROPERTY_PREFIX)
    }
    df.withColumns(computed_cols).select(*spark.table(name).columns).write.insertInto(
        name
    )


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table, replacing any existing external table named ``new_name``."""
    drop_table(spark, new_name)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        args={"old": name, "new": new_name},
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

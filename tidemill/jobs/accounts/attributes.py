"""Jobs that derive, flatten, profile and export account attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.collections import maps_equal
from tidemill.functions.columns import all_not_null, make_struct
from tidemill.functions.numbers import truncating_div
from tidemill.functions.text import full_match_or_null, parse_name_value_pairs
from tidemill.operators.ordered import OrderedRows, lag
from tidemill.operators.profile import profile_columns
from tidemill.operators.projection import flatten_structs
from tidemill.sources.formats import CSV, JSON_LINES, ORC, PARQUET
from tidemill.sources.tables import read_table
from tidemill.storage import resolve_output_path


def account_attributes_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each change's tags and preferences into rows, naming tags by their 1-based position.

    A change with no tags or preferences produces a single row of kind ``none``.
    """
    tags = F.transform(
        "tags",
        lambda tag, index: make_struct(
            kind=F.lit("tag"), name=(index + 1).cast("string"), value=tag
        ),
    )
    preferences = F.transform(
        parse_name_value_pairs("prefs"),
        lambda pair: make_struct(
            kind=F.lit("pref"), name=pair["name"], value=pair["value"]
        ),
    )
    attributes = F.inline_outer(F.flatten(F.array_compact(F.array(tags, preferences))))
    exploded_df = read_table(spark, data_dir, "account_changes").select(
        "seq", attributes.alias("attr_kind", "attr_name", "attr_value")
    )
    return exploded_df.fillna({"attr_kind": "none", "attr_name": ""})


def limit_number_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive exact-precision credit limit columns, a numeric zip code (if valid) and a tier class per upsert."""
    limit, tier = F.col("credit_limit"), F.col("tier")
    return (
        read_table(spark, data_dir, "account_changes")
        .where("is_upsert")
        .select(
            "seq",
            F.floor(limit).cast("long").alias("limit_floor"),
            F.ceil(limit).cast("long").alias("limit_ceil"),
            F.round(limit / 12, 2).cast("decimal(12,2)").alias("monthly"),
            truncating_div(limit, 250).alias("blocks"),
            F.abs(limit - 5000).cast("decimal(13,2)").alias("distance_5000"),
            full_match_or_null(F.trim("address.zip"), "[+-]?[0-9]+")
            .try_cast("int")
            .alias("zip_number"),
            F.when(tier.isin("gold", "business"), "premium")
            .when(tier != "", "standard")
            .otherwise("unknown")
            .alias("tier_class"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile account and feature point columns: missing values, min, max, mean and variance."""
    accounts = read_table(spark, data_dir, "account_changes").select(
        "is_upsert", "tier", "prefs", "credit_limit"
    )
    points = read_table(spark, data_dir, "feature_points").select(
        "pos_x", "response", "class_no"
    )
    return profile_columns(accounts).union(profile_columns(points))


def format_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the changes, including nested columns, as CSV, JSON, ORC and Parquet, and return the rows read back."""
    changes = read_table(spark, data_dir, "account_changes")
    output_dir = resolve_output_path(spark, output)
    round_trip_dfs = [
        file_format.store(changes, (output_dir / name).uri).withColumn(
            "file_format", F.lit(name)
        )
        for name, file_format in {
            "csv": CSV,
            "json": JSON_LINES,
            "orc": ORC,
            "parquet": PARQUET,
        }.items()
    ]
    value_cols = (
        "is_upsert",
        "changed_at",
        "tier",
        "credit_limit",
        "address.street",
        F.array_size("tags").alias("tag_count"),
    )
    return reduce(DataFrame.union, round_trip_dfs).select(
        "file_format", "seq", *value_cols
    )


def account_change_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes changed by each upsert of an active account; an empty list indicates a no-op update.

    Addresses are compared field by field. Preferences are compared as maps, so their order is ignored.
    """
    attributes = "tier", "credit_limit", "address", "tags", "prefs"
    changes = flatten_structs(
        read_table(spark, data_dir, "account_changes").select(
            "seq", "account_id", "is_upsert", *attributes
        )
    )
    fields = changes.drop("seq", "account_id", "is_upsert").columns
    changes_with_previous = (
        OrderedRows.by(changes, ["account_id"], ["seq"])
        .add(before=lag(F.when(F.col("is_upsert"), F.struct(*fields))))
        .rows
    )

    equality_checks = {
        field: F.col(field).eqNullSafe(F.col("before")[field]) for field in fields
    }
    equality_checks["prefs"] = maps_equal(
        *[
            F.map_from_entries(parse_name_value_pairs(prefs))
            for prefs in ("prefs", "before.prefs")
        ]
    )
    changed_fields = F.concat_ws(
        ",", *[F.when(~is_equal, field) for field, is_equal in equality_checks.items()]
    )
    updates = changes_with_previous.where(F.col("is_upsert") & all_not_null("before"))
    return updates.select("seq", "account_id", changed_fields.alias("changed_fields"))

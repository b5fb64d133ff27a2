"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.session import configure_session
from tidemill.sources.kinds import MULTI_RECORD_SCHEMAS

_BYTES_PER_TASK = 128 * 1024 * 1024

SCHEMAS = {
    "card_transactions": "seq long, account_id long, ts timestamp_ntz, amount double, arrived_at timestamp_ntz",
    "account_changes": (
        "seq long, account_id long, is_upsert boolean, changed_at timestamp_ntz, tier string,"
        " credit_limit decimal(12,2), address struct<num:int,street:string,city:string,province:string,zip:string>,"
        " tags array<string>, prefs string"
    ),
    "shop_orders": (
        "seq long, channel string, user_id long, product string, amount int, currency string, ts timestamp_ntz"
    ),
    "rates_history": "seq long, currency string, rate int, valid_from timestamp_ntz",
    "site_events": "seq long, visitor_id long, event_name string, price double, volume int, ts timestamp_ntz",
    "car_readings": "seq long, car_id long, reading_no long, speed int, odometer double, ts timestamp_ntz",
    "topic_records": (
        "seq long, topic string, partition_no int, offset_no long, appended_at timestamp_ntz,"
        " msg_key binary, payload binary"
    ),
    "file_lines": "seq long, file_path string, line_no long, line_text string",
    "graph_vertices": "vertex_id long, category string, pos_x double, pos_y double",
    "graph_edges": "src long, dst long, weight double, kind string",
    "song_plays": "listener string, song string, play_count int",
    "feature_points": (
        "point_id long, pos_x double, pos_y double, response double, class_no int, features array<double>"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey long, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,"
        " o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double,"
        " l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,"
        " l_shipdate timestamp_ntz"
    ),
    **MULTI_RECORD_SCHEMAS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<data_dir>/<name>.parquet``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read a table with its declared schema from ``data_dir``, or from ``path`` if given."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(path or get_table_path(data_dir, name))
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    paced: bool = True,
) -> DataFrame:
    """Stream a table's files, oldest first. If ``paced``, cap micro-batch size based on the shuffle partition count."""
    parent_dir, basename = posixpath.split(
        (path or get_table_path(data_dir, name)).rstrip("/")
    )
    reader = configure_session(spark).readStream
    if paced:
        reader = reader.option(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BYTES_PER_TASK
        )
    # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.schema(SCHEMAS[name]).parquet(
        posixpath.join(parent_dir, f"{{{basename}}}")
    )

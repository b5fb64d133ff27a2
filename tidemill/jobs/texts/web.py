"""Jobs that analyze web pages and web logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of
from tidemill.functions.text import encode_base64, lower_case, pad_left
from tidemill.functions.urls import url_host, url_parameter, url_path
from tidemill.sources.formats import delimited_format
from tidemill.sources.lines import read_lines, split_lines
from tidemill.sources.tables import read_table

DOCUMENT_SCHEMA = "url string, text string"
RANK_SCHEMA = "page_rank int, url string, avg_seconds int"
VISIT_SCHEMA = "address string, url string, date string"


def web_log_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    ranks: str | None = None,
    visits: str | None = None,
    keywords: Sequence[str] = ("solvane", "trelmic"),
    rank_above: int = 40,
    year: int = 2023,
    output: str | None = None,
) -> DataFrame:
    """Find pages with a page rank above ``rank_above`` that contain all keywords and had no visits in ``year``."""
    pages = split_lines(
        read_lines(spark, data_dir, "weblog/documents", documents), DOCUMENT_SCHEMA, "|"
    )
    page_ranks = split_lines(
        read_lines(spark, data_dir, "weblog/ranks", ranks), RANK_SCHEMA, "|"
    )
    page_visits = split_lines(
        read_lines(spark, data_dir, "weblog/visits", visits), VISIT_SCHEMA, "|"
    )

    matching_urls = (
        pages.where(all_of(F.col("text").contains(keyword) for keyword in keywords))
        .select("url")
        .distinct()
    )
    visited_urls = (
        page_visits.where(F.col("date").startswith(f"{year}-")).select("url").distinct()
    )
    high_rank_pages = page_ranks.where(F.col("page_rank") > rank_above).distinct()
    return delimited_format("|").store(
        high_rank_pages.join(matching_urls, "url").join(visited_urls, "url", "anti"),
        output,
    )


def page_url_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and Base64-encode each page's URL, and compute its log-scaled HTML length."""
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        lower_case(url_host("url")).alias("host_name"),
        url_path("url").alias("url_path"),
        pad_left(url_parameter("url", "page"), 4, "0").alias("page_param"),
        encode_base64("url").alias("url_base64"),
        F.log1p(F.char_length("html")).alias("log_size"),
    )

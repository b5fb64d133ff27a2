"""Price rule matching and price aggregations on site events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.aggregates import weighted_average
from tidemill.functions.columns import all_not_null
from tidemill.functions.temporal import epoch_ms
from tidemill.functions.text import parse_unsigned_int, split_exactly, decode_utf8
from tidemill.jobs.topics.records import stream_topic
from tidemill.operators.changelog import apply_changes
from tidemill.operators.joins import AsOfJoinSpec, join_valid_versions
from tidemill.operators.ranking import descending_sort_key, top_n_per_key
from tidemill.sources.tables import read_table
from tidemill.streaming.joins import get_validity_periods
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import buffer_until_watermark
from tidemill.streaming.run import StreamRun
from tidemill.streaming.updating import snapshot_to_changelog


def parse_rule_changes(records: DataFrame) -> DataFrame:
    """Parse rule upserts (``event_name,min_price``) and tombstones (null payload), dropping invalid messages."""
    fields = split_exactly(decode_utf8("payload"), ",", 2)
    changes = records.withColumns(
        {
            "rule_name": decode_utf8("msg_key"),
            "event_name": fields[0],
            "min_price": parse_unsigned_int(fields[1]),
        }
    )
    is_valid = F.col("payload").isNull() | (
        (F.col("event_name") != "") & all_not_null("min_price")
    )
    valid_changes = changes.where(all_not_null("rule_name") & is_valid)
    return valid_changes.select(
        "seq", "appended_at", "rule_name", "event_name", "min_price"
    )


def broadcast_price_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "price_rules",
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Match each event against the price rules valid at its event time. Rules can change while the job runs.

    Time is part of the join key, so an event is compared only with rule versions near its timestamp and a hot event name
    is spread across many tasks. The rules are broadcast while their measured size is small, so events need no shuffle.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    events = run.read(data_dir, "site_events").where(
        all_not_null("ts", "event_name", "price")
    )

    def match_rules(batch: MicroBatch) -> DataFrame:
        rule_versions = get_validity_periods(
            batch,
            batch.rows("rules"),
            AsOfJoinSpec(["rule_name"], "ts", "appended_at", "seq"),
        )
        ready_events = buffer_until_watermark(
            batch, batch.rows("events"), epoch_ms("ts")
        )
        joined = join_valid_versions(
            ready_events,
            rule_versions.where(all_not_null("min_price")).drop("seq"),
            "ts",
            ["event_name"],
        )
        return joined.where(F.col("min_price") <= F.col("price")).select(
            "seq", "rule_name", "min_price"
        )

    rule_changes = stream_topic(
        run, data_dir, topic, "appended_at", "msg_key"
    ).transform(parse_rule_changes)
    sources = {
        "events": run.stream(
            events.select("seq", "ts", "event_name", "price"), "events"
        ).with_event_time("ts"),
        "rules": rule_changes.with_event_time("appended_at"),
    }
    return run.append_each(sources, match_rules)


def weighted_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's total volume and volume-weighted average price, separately for carts and purchases."""
    events = read_table(spark, data_dir, "site_events").where(
        all_not_null("visitor_id") & F.col("event_name").isin("cart", "buy")
    )
    averages = events.groupBy("visitor_id", "event_name").agg(
        weighted_average("price", "volume").alias("average")
    )
    return averages.select(
        "visitor_id",
        "event_name",
        F.col("average.weight").alias("total_volume"),
        F.col("average.mean").alias("weighted_price"),
    )


def daily_top_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 2,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Maintain the top N distinct prices per day and event name, and return the materialized changelog."""
    run = StreamRun(spark, stream, RowOrdering.NONE)
    events = run.read(data_dir, "site_events").where(
        all_not_null("ts", "event_name", "price")
    )

    def update_top_prices(batch: MicroBatch) -> DataFrame:
        prices = batch.with_state("podiums", batch.rows().drop("seq")).distinct()
        top_prices = top_n_per_key(
            prices,
            ["event_day", "event_name"],
            [descending_sort_key(prices, "price")],
            top_n,
            "place_no",
        )
        return snapshot_to_changelog(
            batch,
            top_prices.select("event_day", "event_name", "place_no", "price"),
            "podiums",
        )

    source = run.stream(
        events.select("seq", F.to_date("ts").alias("event_day"), "event_name", "price")
    )
    return apply_changes(run.append_each(source, update_top_prices))

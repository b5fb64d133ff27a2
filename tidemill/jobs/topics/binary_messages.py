"""Jobs that consume topics with binary payloads. Messages that cannot be decoded are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.binary import format_ipv4, decode_uint_le
from tidemill.functions.columns import all_not_null
from tidemill.jobs.topics.records import stream_topic
from tidemill.operators.machines import STATE_BEFORE, FiniteStateMachine
from tidemill.sources.avro import TaggedRecord
from tidemill.sources.formats import CSV
from tidemill.sources.tables import read_table_stream
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.ordered import with_fsm_state
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source

# Protocol state machine for each IP address. EVENT_TYPES is indexed by event code, and TRANSITIONS maps
# each valid (state, event) pair to the next state. Event g completes the sequence and resets to INITIAL.
EVENT_TYPES = "abcdefg"
INITIAL = "INITIAL"
TRANSITIONS = {
    (INITIAL, "a"): "W",
    (INITIAL, "c"): "X",
    ("W", "b"): "Y",
    ("X", "b"): "Y",
    ("X", "d"): "Z",
    ("Y", "e"): "Z",
    ("Z", "g"): INITIAL,
}

# Avro record for schema ID 1: three string fields and an enum.
USER_RECORD = TaggedRecord(
    1,
    {
        "user_name": None,
        "favorite_number": None,
        "favorite_color": None,
        "event_type": ["meeting"],
    },
)


def parse_network_events(records: DataFrame) -> DataFrame:
    """Parse payloads as two little-endian 32-bit integers (address, event type), dropping invalid messages."""
    event_type = F.get(
        F.lit(list(EVENT_TYPES)), decode_uint_le("payload", 4, 4).try_cast("int")
    )
    events = records.where(F.length("payload") == 8).select(
        "seq",
        decode_uint_le("payload", 0, 4).alias("address"),
        event_type.alias("event_type"),
    )
    return events.where(all_not_null("event_type"))


def state_machine_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "net_events",
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Run the protocol state machine for each IP address and emit an alert for every invalid transition."""
    run = StreamRun(spark, stream)
    fsm = FiniteStateMachine(TRANSITIONS, INITIAL)

    def detect_violations(batch: MicroBatch) -> DataFrame:
        parsed = parse_network_events(batch.rows())
        events = with_fsm_state(batch, parsed, ["address"], ["seq"], fsm, "event_type")
        violations = events.where(~fsm.allows(F.col(STATE_BEFORE), F.col("event_type")))
        return violations.select(
            "seq", format_ipv4("address").alias("address"), STATE_BEFORE, "event_type"
        )

    records = stream_topic(run, data_dir, topic)
    return run.append_each(records, detect_violations, run.sink("alerts", path=output))


def avro_user_relay(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "user_avro",
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Decode Avro messages tagged with a schema ID and republish them to the ``text`` and ``avro`` sinks."""
    run = StreamRun(spark, stream)

    def republish(batch: MicroBatch) -> DataFrame:
        users = batch.cache(USER_RECORD.decode(batch.rows(), "payload"))
        batch.emit(
            run.sink("avro"), users.select("seq", USER_RECORD.encode().alias("payload"))
        )
        return users

    records = read_table_stream(spark, data_dir, "topic_records").where(
        F.col("topic") == topic
    )
    return run.append_each(
        Source(records.select("seq", "payload")), republish, run.sink("text", CSV)
    )

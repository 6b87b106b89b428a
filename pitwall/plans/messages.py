"""Decoding of topic messages into bronze records, with a rejection reason for undecodable messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.identity import ID_FIELDS, lap_record_id
from pitwall.functions.json_text import (
    repair_truncated_object,
    extend_object,
    is_json,
    parse_object,
)
from pitwall.functions.text import sanitize_argument
from pitwall.functions.timestamps import current_timestamp_iso
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.schemas import LAP_EVENT_SCHEMA, MESSAGE_SCHEMA
from pitwall.sources.shard_names import (
    DEFAULT_PREFIX,
    SHARD_KEY,
    routing_tokens,
    shard_name,
)


def message_text() -> Column:
    """Cast the message payload to a string without validation. The result may not be valid UTF-8."""
    return F.col("msg_value").cast("string")


def decode(
    messages: DataFrame, fields: Sequence[str] = tuple(LAP_EVENT_SCHEMA.names)
) -> DataFrame:
    """Parse the given lap event fields into columns with lower-case names, and add a rejection `reason`.

    `reason` is null if the payload is a single UTF-8 JSON object, regardless of its fields. Otherwise it
    is `no_value`, `not_utf8`, `not_json` or `not_object`, and the fields are null.
    """
    text = message_text()
    schema = StructType([LAP_EVENT_SCHEMA[name] for name in fields])
    parsed = with_pushdown_barrier(
        messages, _event=F.when(F.is_valid_utf8(text), parse_object(text, schema))
    )
    rejection_reason = (
        F.when(text.isNull() | (text == ""), "no_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(is_json(text), "not_object")
        .otherwise("not_json")
    )
    return parsed.select(
        *messages.columns,
        F.when(F.col("_event").isNull(), rejection_reason).alias("reason"),
        *(F.col("_event")[name].alias(name.lower()) for name in fields),
    )


def is_decodable() -> Column:
    """Check whether a message returned by `decode` can be written to bronze."""
    return F.col("reason").isNull()


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their original bytes and rejection `reason`."""
    return decoded.filter(~is_decodable()).select(*MESSAGE_SCHEMA.names, "reason")


def repair_cut_events(quarantined: DataFrame) -> DataFrame:
    """Repair and return the truncated messages that still contain all the fields identifying their lap.

    Truncated fields stay missing, except that a missing record ID is recomputed with the producer's logic.
    """
    repaired = quarantined.select(*MESSAGE_SCHEMA.names).withColumn(
        "msg_value", repair_truncated_object(message_text()).cast("binary")
    )
    record_id = F.coalesce("record_id", lap_record_id(F.col("laptime")))
    payload_with_id = extend_object(message_text(), {"record_id": record_id}).cast(
        "binary"
    )
    return (
        decode(repaired)
        .dropna(subset=list(ID_FIELDS))
        .withColumn("msg_value", payload_with_id)
        .select(*MESSAGE_SCHEMA.names)
    )


def to_bronze_records(
    decoded: DataFrame, run_id: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Add each bronze record's ingestion metadata, `line_text` and shard `file_name`.

    `line_text` is the original payload, including unknown fields, plus the metadata. It replaces
    `msg_value`, which is retained only for undecodable messages.
    """
    metadata = {
        "_kafka_topic": F.col("topic"),
        "_kafka_partition": F.col("msg_partition"),
        "_kafka_offset": F.col("msg_offset"),
        "_kafka_timestamp": F.unix_millis("msg_timestamp"),
        "_bronze_written_at": current_timestamp_iso(),
    }
    line_columns = {
        "file_name": shard_name(sanitize_argument(run_id), prefix),
        "line_text": F.when(is_decodable(), extend_object(message_text(), metadata)),
        "msg_value": F.when(~is_decodable(), F.col("msg_value")),
    }
    return (
        decoded.withColumns(routing_tokens(F.col("session"), F.col("driver")))
        .withColumns({**metadata, **line_columns})
        .drop(*SHARD_KEY)
    )

"""Bronze layer audits covering files, record fields and message delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_form, duration_ms
from pitwall.functions.identity import lap_record_id
from pitwall.functions.text import is_blank
from pitwall.functions.timestamps import parse_timestamp, utc_date
from pitwall.operators.joins import null_safe_join
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.operators.quantiles import (
    cumulative_histogram,
    histogram_mean,
    histogram_percentile,
)
from pitwall.operators.runs import find_consecutive_runs, gaps_before_runs
from pitwall.operators.sliced_window import max_before, sliced_window
from pitwall.schemas import DURATION_COLUMNS, SESSION
from pitwall.scratch import stage
from pitwall.sources.shard_names import (
    is_shard_file,
    parse_routing_fields,
    parse_name_tokens,
    routing_tokens,
)

_PARTITION_KEY = ("_kafka_topic", "_kafka_partition")
_MESSAGE_KEY = (*_PARTITION_KEY, "_kafka_offset")
_PAYLOAD_COLUMNS = ("driver", "lapnumber", *DURATION_COLUMNS, "compound", *SESSION)


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Report each file name's tokens, whether silver reads it, and valid, blank, malformed and misrouted line counts."""
    line_text = F.col("line_text")
    file_name = F.col("file_name")
    routing_fields = parse_routing_fields(line_text)
    # Routing fields have low cardinality within a file, so aggregate before deriving tokens.
    line_flags = (
        F.isnotnull("address").alias("is_record"),
        is_blank(line_text).alias("blank"),
    )
    line_counts = (
        with_pushdown_barrier(lines, address=routing_fields)
        .groupBy(file_name, "address.session", "address.Driver", *line_flags)
        .count()
    )

    tokens = parse_name_tokens(file_name)
    expected_tokens = routing_tokens(F.col("session"), F.col("Driver"))
    is_record = F.col("is_record")
    count_conditions = {
        "records": is_record,
        "blank_lines": F.col("blank"),
        "broken_lines": ~is_record & ~F.col("blank"),
        "misrouted": is_record
        & F.greatest(
            *(tokens[name] != token for name, token in expected_tokens.items())
        ),
    }
    file_stats = line_counts.groupBy(file_name).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    inventory = file_stats.withColumns(
        {"read_by_silver": is_shard_file(file_name), **tokens}
    )
    misrouted = F.when(F.isnotnull("session_token"), F.col("misrouted"))
    return inventory.withColumn("misrouted", misrouted).select(
        file_name, "read_by_silver", *tokens, *count_conditions
    )


def profile_duration_strings(records: DataFrame) -> DataFrame:
    """Return each distinct lap or sector time string with its format, parsed milliseconds and count (`uses`)."""
    text = F.col("duration_text")
    return (
        records.select(F.explode(F.array(*DURATION_COLUMNS)).alias("duration_text"))
        .dropna()
        .groupBy(text)
        .agg(F.count("*").alias("uses"))
        .select(
            text,
            duration_form(text).alias("form"),
            duration_ms(text).alias("duration_ms"),
            "uses",
        )
    )


def find_invalid_ids(records: DataFrame) -> DataFrame:
    """Find stored ids that differ from the recomputed record hash, labelled `missing`, `wrong_case` or `mismatch`."""
    stored_id = F.col("record_id")
    expected_id = F.col("expected_id")
    status = (
        F.when(stored_id.isNull(), "missing")
        .when(F.lower(stored_id) == expected_id, "wrong_case")
        .otherwise("mismatch")
    )
    return (
        with_pushdown_barrier(records, expected_id=lap_record_id(F.col("laptime")))
        .filter(~stored_id.eqNullSafe(expected_id))
        .groupBy(expected_id, stored_id)
        .agg(status.alias("status"), F.count("*").alias("records"))
    )


def find_duplicate_deliveries(records: DataFrame) -> DataFrame:
    """For each duplicate id, count redeliveries (same Kafka message), replays (same lap in a new message)
    and distinct payloads."""
    duplicate_ids = (
        records.filter(F.isnotnull("record_id"))
        .groupBy("record_id")
        .count()
        .filter(F.col("count") > 1)
    )
    record_count = F.count("*")
    message_count = F.count_distinct(F.struct(*_MESSAGE_KEY))
    return (
        null_safe_join(
            records.filter(F.isnotnull("record_id")),
            duplicate_ids,
            ["record_id"],
            "left_semi",
        )
        .groupBy("record_id")
        .agg(
            record_count.alias("copies"),
            message_count.alias("messages"),
            (record_count - message_count).alias("redeliveries"),
            (message_count - 1).alias("replays"),
            F.count_distinct(F.struct(*_PAYLOAD_COLUMNS)).alias("payload_versions"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find offset ranges missing from bronze between each Kafka partition's first and last ingested offsets."""
    runs = find_consecutive_runs(
        records.dropna(subset=list(_MESSAGE_KEY)), _PARTITION_KEY, "_kafka_offset"
    )
    ordered_runs = sliced_window(
        stage(runs), _PARTITION_KEY, ["run_first"], previous_last=max_before("run_last")
    )
    return gaps_before_runs(
        ordered_runs, _PARTITION_KEY, F.col("previous_last"), "offsets_missing"
    )


def compute_daily_latency(records: DataFrame) -> DataFrame:
    """Compute record counts and broker-to-bronze latency, with exact percentiles, per UTC day and Kafka partition."""
    sent_ms = F.col("_kafka_timestamp")
    latency_ms = F.unix_millis(parse_timestamp(F.col("_bronze_written_at"))) - sent_ms
    group_keys = ["sent_date", *_PARTITION_KEY]
    return (
        cumulative_histogram(
            with_pushdown_barrier(
                records, sent_date=utc_date(sent_ms), lag_ms=latency_ms
            ),
            group_keys,
            "lag_ms",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("records"),
            histogram_mean().alias("avg_lag_ms"),
            histogram_percentile(50).alias("p50_lag_ms"),
            histogram_percentile(95).alias("p95_lag_ms"),
            F.max("value").alias("max_lag_ms"),
        )
    )

"""Cross-layer repair jobs: backfill bronze offset gaps, fix gold drift, and retract a session loaded by mistake."""

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.json_text import parse_object
from pitwall.operators.joins import null_safe_join
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.operators.sliced_window import running_max, sliced_window
from pitwall.plans.gold import GOLD_TABLES, GoldTable, aggregate_gold
from pitwall.plans.medallion import Lakehouse, refresh_gold
from pitwall.plans.messages import to_bronze_records, decode, is_decodable, undecodable
from pitwall.plans.silver import SILVER_KEY, silver_laps
from pitwall.schemas import (
    LAP_EVENT_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SESSION,
    TOPIC_PARTITION_KEY,
)
from pitwall.scratch import stage
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.shard_names import ROUTING_FIELDS, is_shard_file
from pitwall.streaming.ingest import copy_groups

BACKFILL_RUN = "refill"
GAP_KEY = (*TOPIC_PARTITION_KEY, "first_missing", "last_missing")

_DRIFT_TOLERANCE = 1e-9


def message_ids(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the `MESSAGE_ID_COLUMNS` of each bronze record or silver lap, plus any `extra_columns`."""
    kafka_columns = ("_kafka_topic", "_kafka_partition", "_kafka_offset")
    return records.select(
        *(
            F.col(source).alias(name)
            for source, name in zip(kafka_columns, MESSAGE_ID_COLUMNS)
        ),
        *extra_columns,
    )


def messages_in_gaps(messages: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the `GAP_KEY` and `msg_offset` of each message whose offset falls within one of the `gaps`.

    Gaps and offsets are unioned and ordered within each topic partition, avoiding the row explosion of a range join.
    """
    gap_starts = gaps.select(
        *GAP_KEY,
        F.col("first_missing").alias("msg_offset"),
        F.lit(False).alias("is_message"),
    )
    combined = gap_starts.unionByName(
        messages.select(*MESSAGE_ID_COLUMNS, F.lit(True).alias("is_message")),
        allowMissingColumns=True,
    )
    gap_bounds = {
        "first": running_max("first_missing"),
        "last": running_max("last_missing"),
    }
    return (
        sliced_window(
            stage(combined),
            TOPIC_PARTITION_KEY,
            ["msg_offset", "is_message"],
            **gap_bounds,
        )
        .filter(F.col("is_message") & (F.col("msg_offset") <= F.col("last")))
        .select(*TOPIC_PARTITION_KEY, *gap_bounds, "msg_offset")
        .toDF(*GAP_KEY, "msg_offset")
    )


def backfill_gaps(
    messages: DataFrame, missing_offsets: DataFrame, lake: Lakehouse
) -> None:
    """Idempotently ingest the messages at `missing_offsets` as run `BACKFILL_RUN`, quarantining undecodable ones."""
    lake.bronze.location.make_folder()
    pending = missing_offsets.join(
        message_ids(lake.bronze.records(BACKFILL_RUN)),
        list(MESSAGE_ID_COLUMNS),
        "left_anti",
    )
    decoded = stage(
        decode(
            messages.join(pending, list(MESSAGE_ID_COLUMNS), "left_semi"),
            ROUTING_FIELDS,
        )
    )
    lake.undecodable_messages.upsert(undecodable(decoded), MESSAGE_ID_COLUMNS)
    lines = to_bronze_records(
        decoded.filter(is_decodable()), BACKFILL_RUN, lake.bronze.prefix
    )
    lake.bronze.append(
        lines, f"{BACKFILL_RUN}-{uuid.uuid4().hex}", ["msg_partition", "msg_offset"]
    )


def repair_gold(lake: Lakehouse) -> DataFrame:
    """Reconcile gold with a rebuild from silver and return each changed group with its `gold_table` and `finding`.

    A group is `missing` if it is absent from gold, `orphaned` if it exists only in gold, or `stale` if it is
    duplicated or a measure differs by more than a relative tolerance of 1e-9. Other groups are left unchanged.
    """
    totals = stage(aggregate_gold(lake.silver.read()))
    findings = []
    for spec in GOLD_TABLES:
        table = lake.gold.table(spec)
        rebuilt = spec.from_totals(totals)
        drifted = stage(
            _detect_drift(
                spec, table.read() if table.exists() else rebuilt.limit(0), rebuilt
            )
        )
        table.replace(
            drifted.select(*spec.keys),
            null_safe_join(rebuilt, drifted, spec.keys, "left_semi"),
        )
        findings.append(drifted.withColumn("gold_table", F.lit(spec.name)))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )


def _detect_drift(spec: GoldTable, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    def has_drifted(measure: str) -> Column:
        old, new = (F.col(side)[measure].cast("double") for side in ("old", "new"))
        exceeds_tolerance = F.abs(old - new) > _DRIFT_TOLERANCE * F.greatest(
            F.abs(old), F.abs(new)
        )
        return F.coalesce(exceeds_tolerance, old.isNull() != new.isNull())

    measures = F.struct(*spec.measures)
    old_df = stored.select(*spec.keys, measures.alias("old"))
    new_df = rebuilt.select(*spec.keys, measures.alias("new"))
    finding = (
        F.when(F.isnull("old"), "missing")
        .when(F.isnull("new"), "orphaned")
        .when(
            (F.col("rows") > 1) | reduce(or_, map(has_drifted, spec.measures)), "stale"
        )
    )
    return (
        new_df.unionByName(old_df, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            F.max("old").alias("old"),
            F.max("new").alias("new"),
            F.count("old").alias("rows"),
        )
        .select(*spec.keys, finding.alias("finding"))
        .dropna(subset="finding")
    )


def retract_session(
    lake: Lakehouse,
    target_bronze: BronzeFolder,
    race_year: int,
    race_round: int,
    session: str,
) -> None:
    """Copy bronze to the empty `target_bronze`, excluding one session's records, and update silver and gold to match.

    Only the record IDs that silver holds for that session are recomputed, so a duplicate previously dropped in
    favor of a retracted record is restored. The job is idempotent. Afterwards, use `target_bronze` in place of
    the old folder.
    """

    def is_retracted(record: Column) -> Column:
        session_values = zip(SESSION, (race_year, race_round, session))
        return reduce(
            and_, (record[name].eqNullSafe(value) for name, value in session_values)
        )

    is_shard = is_shard_file(F.col("file_name"), prefix=lake.bronze.prefix)
    lines = with_pushdown_barrier(
        lake.bronze.archive(),
        event=F.when(is_shard, parse_object(F.col("line_text"), LAP_EVENT_SCHEMA)),
    )
    target_bronze.append(
        lines.filter(~is_retracted(F.col("event"))), "retained", ["line_id"]
    )
    target_bronze.succeed(lake.bronze)
    copy_groups(lake.bronze, target_bronze)

    retracted_keys = stage(
        lake.silver.read()
        .filter(is_retracted(F.struct(*SESSION)))
        .select(*SILVER_KEY, *SESSION)
    )
    lake.silver.replace(
        retracted_keys,
        stage(
            silver_laps(
                target_bronze.records().join(
                    retracted_keys, list(SILVER_KEY), "left_semi"
                )
            )
        ),
    )
    refresh_gold(lake)

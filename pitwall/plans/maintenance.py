"""Bronze maintenance: compaction, rerouting, recovery of truncated messages and migration of legacy durations."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import is_legacy, modernize_duration
from pitwall.functions.identity import lap_record_id
from pitwall.functions.text import is_blank
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.plans.messages import to_bronze_records, decode, repair_cut_events
from pitwall.schemas import DURATION_COLUMNS
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.shard_names import (
    ROUTING_FIELDS,
    DEFAULT_PREFIX,
    SHARD_KEY,
    is_shard_file,
    parse_routing_fields,
    parse_name_tokens,
    routing_tokens,
    shard_name,
)
from pitwall.streaming.ingest import copy_groups

RECOVERY_RUN = "recovered"


def filter_shard_files(files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep rows whose `file_name` is a valid shard name, and add its three tokens as columns."""
    return with_pushdown_barrier(
        files, **parse_name_tokens(F.col("file_name"), prefix)
    ).filter(F.isnotnull("session_token"))


def file_sizes(lines: DataFrame) -> DataFrame:
    """Count `lines`, non-blank `records` and `bytes` per `file_name`."""
    text = F.col("line_text")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(~is_blank(text)).alias("records"),
        F.sum(F.octet_length(text)).alias("bytes"),
    )


def sum_per_shard(*file_counts: DataFrame) -> DataFrame:
    """Combine DataFrames of counts per `file_name` and sum them per shard across runs. Missing counts are 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), file_counts
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in unioned.drop("file_name").columns
    )
    return filter_shard_files(unioned).groupBy(*SHARD_KEY).agg(*sums)


def compact_bronze(
    source: BronzeFolder, target: BronzeFolder, reroute: bool = False
) -> None:
    """Compact `source` into the empty `target`, making it a drop-in replacement for silver and the consumers."""
    lines = source.archive()
    compact_shards(rerouted(lines, source.prefix) if reroute else lines, target)
    target.succeed(source)
    copy_groups(source, target)


def compact_shards(lines: DataFrame, target: BronzeFolder) -> None:
    """Compact bronze lines into an empty folder, with one shard per session and driver.

    Runs are merged, and blank and duplicate lines are dropped. Malformed lines are kept as is. Files whose
    names have no shard tokens keep all their lines, ordered by `line_id` if present. A shard that is
    too large for one task is split into several files with the same name.
    """
    if target.location.names():
        raise FileExistsError(f"{target.location} is not empty")
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    deduplicated = (
        filter_shard_files(non_blank_lines, target.prefix)
        .select(*SHARD_KEY, "line_text")
        .distinct()
    )
    shard_lines = deduplicated.select(
        shard_name(prefix=target.prefix).alias("file_name"), "line_text"
    )
    non_shard_lines = lines.filter(
        parse_name_tokens(F.col("file_name"), target.prefix)["session_token"].isNull()
    )
    order = ["line_id"] if "line_id" in lines.columns else []
    target.append(
        shard_lines.unionByName(non_shard_lines, allowMissingColumns=True),
        "compacted",
        order,
    )


def rerouted(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return all lines, with each shard record's `file_name` recomputed from its session and driver.

    Sessions are deleted by file name, which misses records misrouted to another session's shard. Records
    keep their run token, and `old_file_name` holds the original file name. Malformed lines and lines in
    files that silver does not read are not moved.
    """
    old_name = F.col("file_name")
    routing_fields = F.when(
        is_shard_file(old_name, prefix=prefix), parse_routing_fields(F.col("line_text"))
    )
    routed = with_pushdown_barrier(lines, address=routing_fields).withColumns(
        routing_tokens(F.col("address.session"), F.col("address.Driver"))
    )
    run_token = parse_name_tokens(old_name, prefix)["run_token"]
    new_name = F.when(F.isnull("address"), old_name).otherwise(
        shard_name(run_token, prefix)
    )
    return routed.select(
        old_name.alias("old_file_name"),
        new_name.alias("file_name"),
        *lines.drop("file_name").columns,
    )


def recover_quarantine(quarantined: DataFrame, bronze: BronzeFolder) -> None:
    """Append repairable quarantined messages to bronze under the run `RECOVERY_RUN`.

    Offsets and IDs are preserved, so silver deduplicates the messages if recovery is rerun.
    """
    repaired = to_bronze_records(
        decode(repair_cut_events(quarantined), ROUTING_FIELDS),
        RECOVERY_RUN,
        bronze.prefix,
    )
    bronze.append(repaired, f"{RECOVERY_RUN}-{uuid.uuid4().hex}")


def has_legacy_duration() -> Column:
    """Check whether any of a bronze record's four durations uses the legacy format."""
    return F.greatest(*(is_legacy(F.col(name)) for name in DURATION_COLUMNS))


def migrate_durations(records: DataFrame) -> DataFrame:
    """Return all bronze records, with legacy durations converted to the current format.

    The record ID hashes the lap time string, so a record whose lap time is converted gets the ID that the
    current producer would assign. Silver can then deduplicate replays of it. Other columns are unchanged.
    """
    migrated = records.withColumns(
        {
            "_renew_id": is_legacy(F.col("laptime")),
            **{name: modernize_duration(F.col(name)) for name in DURATION_COLUMNS},
        }
    )
    record_id = F.when(F.col("_renew_id"), lap_record_id(F.col("laptime"))).otherwise(
        F.col("record_id")
    )
    return migrated.withColumn("record_id", record_id).drop("_renew_id")

"""Transform bronze records into the typed, validated and deduplicated silver lap table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_ms
from pitwall.functions.text import clean_code
from pitwall.functions.timestamps import parse_timestamp
from pitwall.operators.picks import first_per_key
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.schemas import LAP_KEY, SESSION, SILVER_SCHEMA
from pitwall.scratch import stage
from pitwall.sizing import input_bytes
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.change_log import ChangeLog
from pitwall.sources.tables import Table

SILVER_KEY = ("record_id",)

# Deduplication keeps the first record for each lap when sorted by these columns, ascending with nulls last.
ARRIVAL_ORDER = (
    "_kafka_timestamp",
    "_kafka_partition",
    "_kafka_offset",
    "bronze_written_at",
)

# Up to this fraction of silver's size, staging a batch and shuffling it twice is cheaper than shuffling all silver IDs.
_SMALL_MERGE_FRACTION = 0.25


class SilverTable(Table):
    """The silver lap table, with a change log of the sessions modified since their last rebuild.

    Deduplication shuffles the laps by record ID. Bucketing them by session and sorting by lap instead lets
    downstream jobs partially aggregate a driver's laps before the shuffle and skip sessions they do not need.
    """

    def __init__(self, spark: SparkSession, path: object):
        super().__init__(
            spark, path, bucket_by=SESSION, sort_by=(*LAP_KEY, *SILVER_KEY)
        )
        self.changed_sessions = ChangeLog(self.location / "_changed_sessions")

    def replace(self, matching: DataFrame, rows: DataFrame) -> None:
        """Replace rows as in `Table.replace`. `matching` must include the session columns of the rows to delete."""
        self.prepare(SILVER_SCHEMA)
        self.changed_sessions.note(
            rows.select(*SESSION).union(matching.select(*SESSION))
        )
        super().replace(matching, rows)


def with_required_fields(records: DataFrame) -> DataFrame:
    """Add the required typed lap columns. Each is null if its bronze field cannot be parsed."""
    return with_pushdown_barrier(
        records,
        event_timestamp=parse_timestamp(F.col("event_ts")),
        driver_id=clean_code(F.col("driver")),
        lap_number=F.col("lapnumber").try_cast("int"),
        lap_time_ms=duration_ms(F.col("laptime")),
    )


def rejection_rules() -> dict[str, Column]:
    """Return silver's rejection conditions by name, to be evaluated on the output of `with_required_fields`."""
    return {
        "no_record_id": F.isnull("record_id"),
        "bad_event_ts": F.isnull("event_timestamp"),
        "no_driver": F.coalesce("driver_id", F.lit("")) == "",
        "bad_lap_number": F.isnull("lap_number"),
        "bad_lap_time": F.isnull("lap_time_ms"),
    }


def is_rejected() -> Column:
    """Return a predicate that is true if any of the `rejection_rules` matches."""
    return reduce(or_, rejection_rules().values())


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the bronze records that fail validation, unchanged, with every failed rule listed in `reasons`."""
    reasons = matching_condition_names(rejection_rules()).alias("reasons")
    return (
        with_required_fields(records)
        .filter(is_rejected())
        .select(*records.columns, reasons)
    )


def valid_laps(records: DataFrame) -> DataFrame:
    """Project valid bronze records to the silver schema without deduplicating. Also supports streaming DataFrames."""
    optional_columns = {
        "bronze_written_at": parse_timestamp(F.col("_bronze_written_at")),
        "tire_compound": clean_code(F.col("compound")),
        **{
            f"sector{sector}_ms": duration_ms(F.col(f"sector{sector}time"))
            for sector in (1, 2, 3)
        },
    }
    derived_columns = {
        **optional_columns,
        "driver": F.col("driver_id"),
        "lap_time": F.col("lap_time_ms"),
    }
    valid_records = with_required_fields(records).filter(~is_rejected())
    return valid_records.select(
        *(
            derived_columns.get(name, F.col(name)).alias(name)
            for name in SILVER_SCHEMA.names
        )
    )


def arrival_sort_key(
    order_by: Sequence[str] = ARRIVAL_ORDER, then: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts earlier duplicates first, with the `order_by` and `then` columns as named fields."""
    nulls_last = (
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"no{name}"), F.col(name))
    )
    return F.struct(*nulls_last, *then)


def tie_breakers(order_by: Sequence[str] = ARRIVAL_ORDER) -> list[str]:
    """Return the columns that break ties in `order_by`, making deduplication deterministic."""
    return [
        name for name in SILVER_SCHEMA.names if name not in (*SILVER_KEY, *order_by)
    ]


def deduplicate_laps(
    laps: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    return first_per_key(
        laps, SILVER_KEY, [*map(F.asc_nulls_last, order_by), *tie_breakers(order_by)]
    )


def silver_laps(records: DataFrame) -> DataFrame:
    """Return the earliest valid record per lap. Validation runs first, so an invalid duplicate is never selected."""
    return deduplicate_laps(valid_laps(records))


def rebuild_silver(
    bronze: BronzeFolder, silver: SilverTable, num_files: int | None = None
) -> None:
    """Overwrite silver with a full rebuild from bronze."""
    silver.overwrite(silver_laps(bronze.records()), num_files)


def merge_into_silver(
    records: DataFrame, silver: SilverTable, only_new: bool = False
) -> DataFrame:
    """Upsert bronze records into silver by record ID and return the written laps, each with its `action`.

    A lap is `inserted` if its ID is new. Unless `only_new` is set, it is `updated` if it arrived strictly earlier
    than the existing row. That row may belong to any session, so silver's ID and arrival columns are scanned.
    Small batches filter that scan to their own IDs; large batches join to it in the same shuffle that
    deduplicates them. The merge is idempotent, so it is safe to rerun.
    """
    silver.prepare(SILVER_SCHEMA)
    incoming = silver_laps(records)
    existing = silver.read()
    merge_keys = list(SILVER_KEY)
    if input_bytes(records) <= _SMALL_MERGE_FRACTION * input_bytes(existing):
        incoming = stage(incoming)
        existing = silver.read(matching=incoming.select(*merge_keys))
    stored_ranks = existing.select(
        *merge_keys,
        arrival_sort_key().alias("stored_rank"),
        F.struct(*SESSION).alias("stored_in"),
    )
    should_update = F.lit(not only_new) & (arrival_sort_key() < F.col("stored_rank"))
    action = (
        F.when(F.isnull("stored_rank"), "inserted")
        .when(should_update, "updated")
        .alias("action")
    )
    joined = incoming.join(stored_ranks, merge_keys, "left").select(
        *SILVER_SCHEMA.names, action, "stored_in"
    )
    changes = stage(joined.dropna(subset="action"))
    # Stage the outdated IDs separately so their size is known and a small set can be deleted without shuffling silver.
    outdated_keys = stage(
        changes.dropna(subset="stored_in").select(*merge_keys, "stored_in.*")
    )
    silver.replace(outdated_keys, changes.select(*SILVER_SCHEMA.names))
    return changes.drop("stored_in")

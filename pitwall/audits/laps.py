"""Lap-level audits: incomplete laps, missing laps and reconciliation across layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.numbers import positive_or_null
from pitwall.operators.joins import null_safe_join
from pitwall.operators.runs import find_consecutive_runs, gaps_before_runs
from pitwall.plans.extract import LAP_COLUMNS, is_incomplete, is_missing
from pitwall.plans.messages import decode
from pitwall.plans.silver import is_rejected, with_required_fields
from pitwall.schemas import SECTOR_COLUMNS, SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import stage


def summarize_incomplete_laps(source_laps: DataFrame) -> DataFrame:
    """Per session, count source laps dropped by the producer, missing values by column, and drivers with no laps left."""
    missing_conditions = {
        f"no_{column.removesuffix('_us')}": is_missing(column) for column in LAP_COLUMNS
    }
    count_conditions = {
        "laps": F.lit(True),
        "dropped": is_incomplete(),
        **missing_conditions,
    }
    all_laps_dropped = F.isnotnull("driver") & (F.col("dropped") == F.col("laps"))
    return (
        source_laps.groupBy(*SESSION_DRIVER_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(*SESSION)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count_if(all_laps_dropped).alias("drivers_lost"),
        )
    )


def summarize_rejected_laps(records: DataFrame) -> DataFrame:
    """For each session with rejected records, count the laps recovered through a valid duplicate and the laps lost.

    Records with a null id cannot be matched to a duplicate and are counted separately.
    """
    flagged_records = stage(
        with_required_fields(records).select(
            "record_id", *SESSION, is_rejected().alias("rejected")
        )
    )
    rejected_counts = stage(
        flagged_records.filter("rejected").groupBy("record_id", *SESSION).count()
    )
    # If the rejected ids are small enough to broadcast, Spark applies the semi join before shuffling the valid ids.
    valid_ids = (
        flagged_records.filter(~F.col("rejected")).select("record_id").distinct()
    )
    recovered_ids = valid_ids.join(
        rejected_counts.select("record_id"), "record_id", "left_semi"
    ).withColumn("saved", F.lit(True))
    return (
        rejected_counts.join(recovered_ids, "record_id", "left")
        .groupBy(*SESSION)
        .agg(
            F.sum("count").alias("rejected_records"),
            F.sum(F.when(F.isnull("record_id"), F.col("count")).otherwise(0)).alias(
                "without_id"
            ),
            F.count("saved").alias("laps_saved"),
            (F.count("record_id") - F.count("saved")).alias("laps_lost"),
        )
    )


def find_missing_laps(laps: DataFrame) -> DataFrame:
    """Find lap number ranges missing from silver between lap 1 and each driver's last lap."""
    runs = find_consecutive_runs(
        laps.filter(F.col("lap_number") >= 1), SESSION_DRIVER_KEY, "lap_number"
    )
    previous_run_end = F.lag("run_last", default=0).over(
        Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("run_first")
    )
    gaps = gaps_before_runs(runs, SESSION_DRIVER_KEY, previous_run_end, "laps_missing")
    return gaps.withColumns(
        {name: F.col(name).cast("int") for name in ("first_missing", "last_missing")}
    )


def repair_sectors(laps: DataFrame) -> DataFrame:
    """Return laps with null sector times, imputing a single missing sector as the remaining lap time if positive.

    `status` is `repaired`, `inconsistent` (no positive remainder) or `underdetermined` (multiple sectors missing).
    """
    missing_count = sum(F.isnull(sector).cast("int") for sector in SECTOR_COLUMNS)
    remainder = F.col("lap_time_ms") - sum(
        F.zeroifnull(sector).cast("decimal(20,0)") for sector in SECTOR_COLUMNS
    )
    imputed_ms = F.when(
        missing_count == 1, positive_or_null(remainder.try_cast("long"))
    )
    status = (
        F.when(missing_count > 1, "underdetermined")
        .when(imputed_ms.isNull(), "inconsistent")
        .otherwise("repaired")
    )
    has_missing_sector = (
        F.isnull(SECTOR_COLUMNS[0])
        | F.isnull(SECTOR_COLUMNS[1])
        | F.isnull(SECTOR_COLUMNS[2])
    )
    return laps.filter(has_missing_sector).select(
        "record_id",
        "lap_time_ms",
        *(F.coalesce(sector, imputed_ms).alias(sector) for sector in SECTOR_COLUMNS),
        status.alias("status"),
    )


def reconcile_layers(
    messages: DataFrame, records: DataFrame, laps: DataFrame
) -> DataFrame:
    """Per session, count distinct ids in the topic, bronze and silver, and the ids missing from the next layer.

    An id counts as present in the next layer if it appears there under any session.
    """
    columns = ["record_id", *SESSION]
    layers = {"topic": decode(messages, columns), "bronze": records, "silver": laps}
    topic, bronze, silver = (
        df.select(*columns, F.lit(name).alias("layer")) for name, df in layers.items()
    )
    layer_presence = stage(
        topic.union(bronze)
        .union(silver)
        .filter(F.isnotnull("record_id"))
        .groupBy(*columns)
        .agg(*(F.bool_or(F.col("layer") == name).alias(name) for name in layers))
    )
    # Almost all ids belong to a single session, so only the rest need their flags merged across sessions.
    multi_session_ids = (
        layer_presence.groupBy("record_id")
        .agg(
            F.count("*").alias("sessions"),
            F.struct(*(F.bool_or(name).alias(name) for name in layers)).alias("any"),
        )
        .filter(F.col("sessions") > 1)
    )

    def count_pending(layer: str, source: str) -> Column:
        return F.count_if(F.col(source) & ~F.coalesce(f"any.{layer}", layer)).alias(
            f"awaiting_{layer}"
        )

    return (
        null_safe_join(layer_presence, multi_session_ids, ["record_id"], "left")
        .groupBy(*SESSION)
        .agg(
            *(F.count_if(name).alias(f"{name}_ids") for name in layers),
            count_pending("bronze", source="topic"),
            count_pending("silver", source="bronze"),
        )
    )

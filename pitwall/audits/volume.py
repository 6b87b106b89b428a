"""Bronze volume audits: distinct lap and driver counts over any set of days, and hot sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import clean_code
from pitwall.functions.timestamps import utc_date
from pitwall.schemas import SESSION

# 2 ** 14 registers give a standard error of 0.8 percent in 16 KiB.
_SKETCH_BITS = 14


def daily_summaries(records: DataFrame) -> DataFrame:
    """Return the record count and HyperLogLog sketches of record IDs and drivers per UTC `sent_date`."""
    record_id = F.col("record_id")
    driver = clean_code(F.col("driver"))
    # Sketches ignore empty strings. That is intended for drivers, but IDs are hashed so an empty ID still counts.
    id_hash = F.when(record_id.isNotNull(), F.xxhash64(record_id))
    return records.groupBy(utc_date(F.col("_kafka_timestamp")).alias("sent_date")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(id_hash, _SKETCH_BITS).alias("lap_sketch"),
        F.hll_sketch_agg(driver, _SKETCH_BITS).alias("driver_sketch"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct laps and drivers in `summaries` per day (`grain` is `day`) and overall (`all`)."""
    measures = [
        F.zeroifnull(F.sum("records")).alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("lap_sketch")).alias("distinct_laps"),
        F.hll_sketch_estimate(F.hll_union_agg("driver_sketch")).alias(
            "distinct_drivers"
        ),
    ]
    daily_counts = summaries.groupBy(F.lit("day").alias("grain"), "sent_date").agg(
        *measures
    )
    return daily_counts.unionByName(
        summaries.agg(F.lit("all").alias("grain"), *measures), allowMissingColumns=True
    )


def find_hot_sessions(records: DataFrame, min_percent: float = 0.5) -> DataFrame:
    """Return the sessions that account for at least `min_percent` percent of all records.

    Counts are exact. Partial aggregation emits one row per session per task, which shuffles no more
    data than a frequent-items sketch would and avoids a single-task merge.
    """
    counts = records.groupBy(*SESSION).agg(F.count("*").alias("est_records"))
    with_total = counts.withColumn("total_records", records.agg(F.count("*")).scalar())
    return with_total.filter(
        F.col("est_records") * 100 >= F.col("total_records") * min_percent
    )

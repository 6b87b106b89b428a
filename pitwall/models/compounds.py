"""Impute the tire compound for laps where it is missing or invalid.

The compound is constant within an *outing* (the laps between two pit stops), and stops can be
detected from sector times alone. A random forest predicts an outing's compound from its session
type, length, tire wear, and pace relative to the driver's adjacent outings.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.corrections import (
    get_current_laps,
    driver_lap_window,
    cumulative_lap_window,
)
from pitwall.models.features import (
    encode_compound,
    feature_vector,
    sector_excess_ms,
    sector_ratio,
)
from pitwall.operators.joins import join_as_of
from pitwall.plans.quality import has_plausible_time
from pitwall.schemas import COMPOUNDS, RACE_SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import stage

# Minimum time lost to a pit stop (next lap's first sector) and to the pit entry (last sector).
_STOP_MS = 8000
_PIT_ENTRY_MS = 2500
_CLEAN_FACTOR = 1.035


def has_known_compound() -> Column:
    """Check whether the lap's compound exactly matches one of `COMPOUNDS`; false for null."""
    return F.isnotnull("tire_compound") & F.col("tire_compound").isin(*COMPOUNDS)


def _with_outing_number(laps: DataFrame) -> DataFrame:
    """Return current laps with an `outing` number that increments after each detected pit stop."""
    session_window = driver_lap_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sector_loss_ms(sector: str) -> Column:
        return sector_excess_ms(
            sector, F.percentile(sector_ratio(sector), 0.3).over(session_window)
        )

    is_out_lap = F.coalesce(
        F.col("stop_ms") > _STOP_MS,
        F.lag("entry_ms").over(driver_lap_window()) > _PIT_ENTRY_MS,
    )
    return (
        get_current_laps(laps)
        .withColumns(
            {
                "stop_ms": sector_loss_ms("sector1_ms"),
                "entry_ms": sector_loss_ms("sector3_ms"),
            }
        )
        .withColumn("after_stop", is_out_lap)
        .withColumn("outing", F.count_if("after_stop").over(cumulative_lap_window()))
    )


def build_outing_features(laps: DataFrame) -> DataFrame:
    """Return each outing's `first_lap`, `features` and `known_compound` (the mode of its labelled laps)."""
    outing_keys = [*SESSION_DRIVER_KEY, "outing"]
    lap_time = F.when(has_plausible_time(), F.col("lap_time_ms"))
    clean_time = F.when(lap_time <= F.col("best_ms") * _CLEAN_FACTOR, lap_time)
    outing_stats = (
        _with_outing_number(laps)
        .withColumn("best_ms", F.min(lap_time).over(Window.partitionBy(*outing_keys)))
        .groupBy(*outing_keys)
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.min(lap_time).alias("best_ms"),
            F.when(
                F.count(clean_time) >= 5, F.regr_slope(clean_time, "lap_number")
            ).alias("wear_ms"),
            F.mode(
                F.when(has_known_compound(), F.col("tire_compound")), deterministic=True
            ).alias("known_compound"),
            F.count_if(has_known_compound()).alias("labelled_laps"),
        )
    )

    outing_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("outing")
    session_window = outing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session = F.upper(F.trim("session"))
    best_ms = F.col("best_ms")
    features = feature_vector(
        session.contains("Q"),
        session == RACE_SESSION,
        session.startswith("FP"),
        F.col("outing"),
        F.col("outing") == F.max("outing").over(session_window),
        F.col("last_lap").cast("long") - F.col("first_lap"),
        F.coalesce("wear_ms", F.lit(-1000)),
        best_ms - F.min(best_ms).over(session_window),
        best_ms - F.lag(best_ms).over(outing_window),
        best_ms - F.lead(best_ms).over(outing_window),
    )
    return outing_stats.select(
        *SESSION_DRIVER_KEY, "first_lap", "known_compound", "labelled_laps", features
    )


def infer_compounds(reference_laps: DataFrame, laps: DataFrame) -> DataFrame:
    """Add `predicted_compound` to `laps`, training on the silver `reference_laps`, which must include them.

    Outings with labelled laps use their known compound; the rest use the random forest's prediction.
    """
    outings = stage(build_outing_features(reference_laps))
    known_compound = F.col("known_compound")
    train_df = outings.filter(known_compound.isNotNull()).withColumn(
        "label", encode_compound(known_compound) - 1
    )
    if train_df.isEmpty():
        classified = outings.withColumn("prediction", F.lit(0))
    else:
        classifier = RandomForestClassifier(
            numTrees=30,
            maxDepth=7,
            minInstancesPerNode=3,
            weightCol="labelled_laps",
            seed=0,
        )
        classified = classifier.fit(train_df).transform(outings)

    prediction = F.get(F.lit(list(COMPOUNDS)), F.col("prediction").cast("int"))
    imputed = classified.select(
        *SESSION_DRIVER_KEY,
        "first_lap",
        F.coalesce(known_compound, prediction).alias("predicted_compound")
    )
    return join_as_of(
        laps, imputed, SESSION_DRIVER_KEY, at="lap_number", valid_from="first_lap"
    )

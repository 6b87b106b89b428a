"""Shared model features and the train/holdout split."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.corrections import cumulative_lap_window
from pitwall.analytics.tires import is_stint_start
from pitwall.schemas import COMPOUNDS

# Hold out entire races to avoid leakage, since laps within a race are highly correlated.
HOLDOUT_MODULUS = 5


def in_held_out_race() -> Column:
    """Check whether the row's race is in the holdout set. False if the race is unknown."""
    return (F.col("race_round") % HOLDOUT_MODULUS).eqNullSafe(0)


def encode_compound(compound: Column) -> Column:
    """Return the compound's 1-based index in `COMPOUNDS`, or 0 for null and unrecognized values."""
    return F.zeroifnull(F.array_position(F.lit(list(COMPOUNDS)), compound))


def feature_vector(*features: Column) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector named `features`, filling nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    ).alias("features")


def with_tire_age(current_laps: DataFrame) -> DataFrame:
    """Add `tire_age` (in laps) and `stints_so_far` without looking ahead to later laps."""
    stint_start = F.max(F.when(F.col("opens"), F.col("lap_number"))).over(
        cumulative_lap_window()
    )
    return current_laps.withColumn("opens", is_stint_start()).withColumns(
        {
            "tire_age": F.col("lap_number").cast("long") - stint_start,
            "stints_so_far": F.count_if("opens").over(cumulative_lap_window()),
        }
    )


def sector_ratio(sector: str) -> Column:
    """Return a sector's time relative to sector 2, which has no pit lane. Unaffected by traffic and slow laps."""
    return F.try_divide(sector, "sector2_ms")


def sector_excess_ms(sector: str, baseline_ratio: Column) -> Column:
    """Return the time lost in this sector alone: the pit entry in sector 3, or the pit stop in sector 1."""
    return F.col(sector) - F.col("sector2_ms") * baseline_ratio

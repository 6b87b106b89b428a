"""Predict the probability that a driver changes compound at the end of a race lap.

The strongest predictor is the pit entry, which slows only the last sector. Tire age, compound and
the number of previous stops distinguish a compound change from a stop for the same compound.
"""

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_race_laps, driver_lap_window
from pitwall.functions.numbers import positive_or_null
from pitwall.models.features import (
    encode_compound,
    feature_vector,
    sector_excess_ms,
    sector_ratio,
    with_tire_age,
)
from pitwall.schemas import RACE_DRIVER_KEY


def stop_examples(laps: DataFrame) -> DataFrame:
    """Build `changes_tire` and `features` for each current race lap whose compound and next compound are known.

    Only the label uses data from the next lap.
    """
    lookback_window = driver_lap_window().rowsBetween(-5, -1)
    history = with_tire_age(
        get_current_race_laps(laps).filter(F.isnotnull("race_round"))
    ).withColumns(
        {
            "next": F.lead(F.struct("lap_number", "tire_compound")).over(
                driver_lap_window()
            ),
            "recent_best_ms": F.min(
                positive_or_null(F.col("lap_time_ms").cast("double"))
            ).over(lookback_window),
            "usual_ratio": F.avg(sector_ratio("sector3_ms")).over(lookback_window),
        }
    )
    changes_tire = F.col("next.tire_compound") != F.col("tire_compound")
    is_consecutive = F.col("next.lap_number") == F.col("lap_number").cast("long") + 1
    return history.filter(is_consecutive & changes_tire.isNotNull()).select(
        "record_id",
        *RACE_DRIVER_KEY,
        "lap_number",
        changes_tire.alias("changes_tire"),
        feature_vector(
            sector_excess_ms("sector3_ms", F.col("usual_ratio")),
            F.col("lap_time_ms") - F.col("recent_best_ms"),
            F.col("tire_age"),
            F.col("stints_so_far"),
            encode_compound(F.col("tire_compound")),
        ),
    )


@dataclass(frozen=True)
class StopModel:
    """Random forest whose leaves hold compound change rates. `forest` is None if there was no training data."""

    forest: RandomForestRegressionModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "StopModel":
        """Fit the model on the output of `stop_examples`."""
        train_df = examples.select(
            "features", F.col("changes_tire").cast("double").alias("label")
        )
        if train_df.isEmpty():
            return cls()
        regressor = RandomForestRegressor(
            numTrees=8, maxDepth=5, maxBins=64, minInstancesPerNode=5, seed=0
        )
        return cls(regressor.fit(train_df))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with `stop_probability`."""
        scored = (
            self.forest.transform(examples)
            if self.forest
            else examples.withColumn("prediction", F.lit(0.0))
        )
        return scored.withColumnRenamed("prediction", "stop_probability").drop(
            "features"
        )

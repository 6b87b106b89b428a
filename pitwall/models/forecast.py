"""Forecast each race lap's time from the preceding laps.

The baseline prediction (`anchor_ms`) is the previous lap time during a field-wide slowdown, and the
driver's recent clean pace otherwise. A decision tree fitted on the residuals identifies cases where
the baseline is biased, such as fresh tires. Each leaf applies its median residual as a correction,
which minimizes absolute error.
"""

from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_race_laps, driver_lap_window
from pitwall.models.features import encode_compound, feature_vector, with_tire_age
from pitwall.operators.joins import null_safe_join
from pitwall.plans.quality import has_plausible_time
from pitwall.schemas import COMPOUNDS, PLAUSIBLE_LAP_MS, RACE_KEY, RACE_DRIVER_KEY
from pitwall.scratch import stage

# Thresholds for clean and slowed laps, as multiples of the driver's recent best time.
_CLEAN_FACTOR = 1.02
_SLOWED_FACTOR = 1.12
# Residuals are scaled roughly linearly below this value and logarithmically above it, so the tree
# does not waste splits on a few large, unpredictable outliers.
_ERROR_SCALE_MS = 500


def forecast_examples(laps: DataFrame) -> DataFrame:
    """Build `previous_ms`, `anchor_ms` and `features` for each plausible current race lap with a previous lap.

    The features use only the lap number and compound of the lap being predicted.
    """
    lap_time = F.col("lap_time_ms")
    compound = F.col("tire_compound")
    valid_laps = get_current_race_laps(laps).filter(
        F.isnotnull("race_round") & has_plausible_time()
    )
    recent_best = F.min(lap_time).over(driver_lap_window().rowsBetween(-7, 0))
    flagged_laps = with_tire_age(
        valid_laps.withColumn(
            "tire_compound", F.when(compound.isin(*COMPOUNDS), compound)
        )
    ).withColumns(
        {
            "clean_ms": F.when(lap_time <= recent_best * _CLEAN_FACTOR, lap_time),
            "slowed": lap_time > recent_best * _SLOWED_FACTOR,
        }
    )

    def lookback_window(num_laps: int) -> WindowSpec:
        return driver_lap_window().rowsBetween(-num_laps, -1)

    pace = F.coalesce(
        F.avg("clean_ms").over(lookback_window(2)),
        F.last("clean_ms", ignorenulls=True).over(lookback_window(8)),
    )
    history = stage(
        flagged_laps.select(
            "record_id",
            *RACE_DRIVER_KEY,
            "lap_number",
            "lap_time_ms",
            "slowed",
            "tire_age",
            encode_compound(compound).alias("compound"),
            encode_compound(F.lag(compound, 2).over(driver_lap_window())).alias(
                "earlier_compound"
            ),
            F.lag("lap_number").over(driver_lap_window()).alias("previous_lap"),
            F.lag(lap_time).over(driver_lap_window()).alias("previous_ms"),
            F.coalesce(pace, F.min(lap_time).over(lookback_window(8))).alias("pace_ms"),
            F.count_if("slowed").over(lookback_window(4)).alias("recently_slowed"),
        )
    )
    slowdown_rates = history.groupBy(
        *RACE_KEY, F.col("lap_number").alias("previous_lap")
    ).agg(F.avg(F.col("slowed").cast("double")).alias("field_slowed"))

    previous_ms = F.col("previous_ms")
    is_field_slowed = F.col("field_slowed") > 0.5
    baseline_ms = F.when(
        is_field_slowed & ~F.col("tire_age").eqNullSafe(1), previous_ms
    ).otherwise(F.col("pace_ms"))
    return null_safe_join(
        history.filter(previous_ms.isNotNull()),
        slowdown_rates,
        [*RACE_KEY, "previous_lap"],
    ).select(
        "record_id",
        *RACE_DRIVER_KEY,
        "lap_number",
        "lap_time_ms",
        previous_ms,
        baseline_ms.alias("anchor_ms"),
        feature_vector(
            is_field_slowed,
            previous_ms - F.col("pace_ms"),
            F.col("recently_slowed"),
            F.least("tire_age", F.lit(5)),
            F.col("compound"),
            F.col("compound") - F.col("earlier_compound"),
            F.col("lap_number").cast("long") - F.col("previous_lap") > 1,
        ),
    )


@dataclass(frozen=True)
class LapTimeModel:
    """Decision tree with per-leaf corrections to the baseline. Falls back to the baseline if there is no tree."""

    tree: DecisionTreeRegressionModel | None = None
    corrections_ms: tuple[float, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> "LapTimeModel":
        """Fit the model on the output of `forecast_examples`."""
        residual = F.col("lap_time_ms") - F.col("anchor_ms")
        label = F.asinh(residual / _ERROR_SCALE_MS)
        train_df = stage(
            examples.select("features", residual.alias("error"), label.alias("label"))
        )
        if train_df.isEmpty():
            return cls()
        tree = DecisionTreeRegressor(
            maxDepth=6, minInstancesPerNode=10, leafCol="leaf", seed=0
        ).fit(train_df)
        leaf_medians = (
            tree.transform(train_df)
            .groupBy("leaf")
            .agg(F.percentile_approx("error", 0.5, 1000))
        )
        return cls(tree, tuple(median for _, median in sorted(leaf_medians.collect())))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `anchor_ms` and `features` with `predicted_ms`."""
        passthrough_cols = examples.drop("anchor_ms", "features").columns
        predicted_ms = F.col("anchor_ms")
        if self.tree is not None:
            examples = self.tree.transform(examples)
            correction = F.get(
                F.lit(list(self.corrections_ms)), F.col("leaf").cast("int")
            )
            predicted_ms = F.greatest(
                predicted_ms + correction, F.lit(PLAUSIBLE_LAP_MS[0])
            )
        return examples.select(*passthrough_cols, predicted_ms.alias("predicted_ms"))

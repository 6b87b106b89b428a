"""Anomaly scoring to detect lap timing faults.

Each lap is described by signals that isolate the normal causes of a slow lap. Traffic and slow
periods affect all sectors equally, a pit stop affects only the first sector and the pit entry only
the last, and none of them causes a mismatch between the sector sum and the lap time. Each signal's
normal range is fitted on laps with consistent times, including pit stops and slow periods, so only
laps that these causes cannot explain are outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.models.features import sector_excess_ms
from pitwall.operators.joins import null_safe_join
from pitwall.plans.quality import (
    has_plausible_time,
    has_valid_sectors,
    sector_sum_error_ms,
)
from pitwall.schemas import LAP_KEY, PLAUSIBLE_LAP_MS, SECTOR_COLUMNS, SESSION
from pitwall.scratch import stage

ANOMALY_THRESHOLD = 1.5

# Maps each signal to the minimum width of its normal range on either side of the median.
_SIGNALS = {
    "lap_pace": 0.05,
    "middle_sector_pace": 0.05,
    "first_sector_loss": 2000.0,
    "last_sector_loss": 2000.0,
    "sector_sum": 2.0,
    "impossible_time": 1.0,
}
# Pit stops and slow laps make up well over 1% of laps, and timing faults well under 1%.
_NORMAL_QUANTILES = (0.01, 0.5, 0.99)
# Normal disruptions only make laps slower, so the clean baseline lies below the median.
_BASELINE_QUANTILE = 0.3


def lap_signals(laps: DataFrame) -> DataFrame:
    """Compute each silver lap's signals against its session baseline; null where the time or baseline is missing."""
    time_cols = ("lap_time_ms", *SECTOR_COLUMNS)
    is_trusted = F.coalesce(has_plausible_time() & has_valid_sectors(), F.lit(False))
    baseline_aggs = (
        F.percentile_approx(name, _BASELINE_QUANTILE, 200).alias(f"usual_{name}")
        for name in time_cols
    )
    baselines = stage(
        laps.dropna(subset=list(SESSION))
        .filter(is_trusted)
        .groupBy(*SESSION)
        .agg(*baseline_aggs)
    )
    lap_ms, (min_lap_ms, max_lap_ms) = (
        F.col("lap_time_ms").cast("double"),
        PLAUSIBLE_LAP_MS,
    )

    def log_pace_ratio(name: str) -> Column:
        return F.log(
            F.when(F.col(name) < 1, 1).otherwise(F.col(name)) / F.col(f"usual_{name}")
        )

    def sector_loss_ms(sector: str) -> Column:
        return sector_excess_ms(
            sector, F.col(f"usual_{sector}") / F.col("usual_sector2_ms")
        )

    return null_safe_join(laps, baselines, SESSION, "left").select(
        "record_id",
        *LAP_KEY,
        *time_cols,
        is_trusted.alias("trusted"),
        log_pace_ratio("lap_time_ms").alias("lap_pace"),
        log_pace_ratio("sector2_ms").alias("middle_sector_pace"),
        sector_loss_ms("sector1_ms").alias("first_sector_loss"),
        sector_loss_ms("sector3_ms").alias("last_sector_loss"),
        sector_sum_error_ms().alias("sector_sum"),
        F.greatest(min_lap_ms - lap_ms, lap_ms - max_lap_ms, F.lit(0.0)).alias(
            "impossible_time"
        ),
    )


@dataclass(frozen=True)
class NormalRanges:
    """The lower bound, median and upper bound of each signal on trusted laps."""

    ranges: dict[str, tuple[float, float, float]]

    @classmethod
    def fit(cls, signals: DataFrame) -> "NormalRanges":
        """Fit the ranges on the trusted rows of `lap_signals` in a single pass."""
        quantile_aggs = (
            F.percentile_approx(name, _NORMAL_QUANTILES, 5000).alias(name)
            for name in _SIGNALS
        )
        quantiles = signals.filter("trusted").agg(*quantile_aggs).first()
        return cls(
            {name: tuple(quantiles[name] or (0.0, 0.0, 0.0)) for name in _SIGNALS}
        )

    def score(self, signals: DataFrame) -> DataFrame:
        """Replace the signal columns with `anomaly_score`, `strongest_signal` and the `suspect` flag.

        The score is 0 at the median, 1 at the bounds of the normal range, and grows logarithmically.
        """
        scores = (
            F.struct(self._score(name).alias("score"), F.lit(name).alias("name"))
            for name in _SIGNALS
        )
        return signals.withColumn("strongest", F.greatest(*scores)).select(
            *signals.drop("trusted", *_SIGNALS).columns,
            F.col("strongest.score").alias("anomaly_score"),
            F.col("strongest.name").alias("strongest_signal"),
            (F.col("strongest.score") >= ANOMALY_THRESHOLD).alias("suspect"),
        )

    def _score(self, name: str) -> Column:
        low, median, high = self.ranges[name]
        upper_deviation = (F.col(name) - median) / max(high - median, _SIGNALS[name])
        lower_deviation = (median - F.col(name)) / max(median - low, _SIGNALS[name])
        return F.log2(1 + F.greatest(upper_deviation, lower_deviation, F.lit(0.0)))

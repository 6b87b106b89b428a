"""Race analytics queries over the silver table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import clipping, corrections, pace, results, tires
from pitwall.sources.catalog import load


def current_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each lap, so corrected laps are counted once."""
    return corrections.resolve_corrections(load(spark, data_dir, "lap_times"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's pace after timing corrections with the pace reported in gold."""
    return corrections.compute_correction_impact(load(spark, data_dir, "lap_times"))


def session_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each session by best lap time, with the gap to the fastest."""
    return results.build_leaderboard(load(spark, data_dir, "lap_times"))


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finishing order of each race."""
    return results.compute_race_classification(load(spark, data_dir, "lap_times"))


def lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap-by-lap running order of each race, with gaps to the leader and the car ahead."""
    return results.compute_running_order(load(spark, data_dir, "lap_times"))


def race_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive laps led by each driver in each race."""
    return results.find_lead_periods(load(spark, data_dir, "lap_times"))


def overtake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver overtook or was overtaken in each race."""
    return results.count_overtakes(load(spark, data_dir, "lap_times"))


def season_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize races, wins, podiums, poles and places gained per season and driver."""
    return results.summarize_seasons(load(spark, data_dir, "lap_times"))


def pace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lap counts, driver counts and pace per session, with race and season subtotals and a grand total."""
    return pace.compute_pace_rollup(load(spark, data_dir, "lap_times"))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time percentiles per season, session type and compound."""
    return pace.compute_approx_quantiles(load(spark, data_dir, "lap_times"))


def pace_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lap time quartiles per session and driver, plus average pace excluding slow laps."""
    return pace.compute_pace_distribution(load(spark, data_dir, "lap_times"))


def rolling_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's five-lap rolling average and lap-to-lap delta."""
    return pace.compute_rolling_pace(load(spark, data_dir, "lap_times"))


def ideal_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each driver's best lap and the sum of their best sector times."""
    return pace.compute_ideal_laps(load(spark, data_dir, "lap_times"))


def slow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lap ranges in each race where the whole field slowed, e.g. behind a safety car."""
    return pace.find_field_slowdowns(load(spark, data_dir, "lap_times"))


def sigma_clipped_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace per session and driver, excluding pit stops and other outlier laps."""
    return clipping.compute_sigma_clipped_pace(load(spark, data_dir, "lap_times"))


def tire_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tyre stints per session and driver."""
    return tires.summarize_stints(load(spark, data_dir, "lap_times"))


def tire_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time lost per lap within each race stint."""
    return tires.compute_degradation(load(spark, data_dir, "lap_times"))


def tire_strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finishing positions per race and tyre strategy."""
    return tires.summarize_strategies(load(spark, data_dir, "lap_times"))


def pit_stop_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer pit stops from compound changes and estimate the time lost in each."""
    return tires.compute_pit_stop_losses(load(spark, data_dir, "lap_times"))

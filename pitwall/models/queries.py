"""Rating and model queries over the input tables in a data directory.

Supervised models train on four out of every five races and return predictions for the held-out
races alongside the actual values, so the output can be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.dimensions.races import get_race_circuits
from pitwall.models import anomalies, compounds, forecast, ratings, stops, styles, wear
from pitwall.models.features import in_held_out_race
from pitwall.scratch import stage
from pitwall.sources.catalog import load


def driver_pace_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver's pace as a lap time multiplier, comparable across circuits and opponents."""
    return ratings.pace_factors(load(spark, data_dir, "lap_times"))


def driver_elo_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings from race results, updated monthly based on opponent strength."""
    return ratings.elo_ratings(
        load(spark, data_dir, "lap_times"), load(spark, data_dir, "race_calendar")
    )


def fuel_corrected_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time lost per lap to tire wear by circuit and compound, corrected for fuel burn."""
    circuits = get_race_circuits(
        load(spark, data_dir, "race_calendar"), load(spark, data_dir, "circuits")
    )
    return wear.wear_by_circuit(load(spark, data_dir, "lap_times"), circuits)


def lap_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each held-out race lap's time from earlier laps, with the previous lap time for comparison."""
    examples = forecast.forecast_examples(load(spark, data_dir, "lap_times"))
    model = forecast.LapTimeModel.fit(examples.filter(~in_held_out_race()))
    return model.predict(examples.filter(in_held_out_race()))


def pit_stop_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a compound change after each held-out race lap, with the actual outcome."""
    examples = stage(stops.stop_examples(load(spark, data_dir, "lap_times")))
    model = stops.StopModel.fit(examples.filter(~in_held_out_race()))
    return model.predict(examples.filter(in_held_out_race()))


def compound_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the compound for held-out laps and for laps where it is missing or invalid."""
    laps = load(spark, data_dir, "lap_times")
    laps = laps.withColumn(
        "held_out", compounds.has_known_compound() & in_held_out_race()
    )
    masked_laps = laps.withColumn(
        "tire_compound", F.when(~F.col("held_out"), F.col("tire_compound"))
    )
    predictions = compounds.infer_compounds(
        masked_laps, laps.filter(F.col("held_out") | ~compounds.has_known_compound())
    )
    return predictions.select(
        "record_id", "held_out", "tire_compound", "predicted_compound"
    )


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into four clusters by their sector performance relative to the field."""
    return styles.style_clusters(load(spark, data_dir, "lap_times"))


def lap_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's anomaly score: high for timing faults, low for pit stops, traffic and slow periods."""
    signals = anomalies.lap_signals(load(spark, data_dir, "lap_times"))
    return anomalies.NormalRanges.fit(signals).score(signals)

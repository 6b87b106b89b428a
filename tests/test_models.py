"""Test ratings against brute-force implementations and evaluate trained models on holdout races."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.models import anomalies, forecast, queries, stops, wear
from pitwall.models.features import HOLDOUT_MODULUS
from pitwall.schemas import (
    COMPOUNDS,
    PLAUSIBLE_LAP_MS,
    RACE_KEY,
    SECTOR_COLUMNS,
    SESSION,
    SILVER_SCHEMA,
)
from pitwall.sources.catalog import load, table_path
from tests.support.comparison import run_sql_definition, values
from tests.support.rows import timestamp_at, make_dataframe, lap, table, write_tables


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def stored_laps(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "lap_times"))


def test_pace_factors_match_ten_iterations_of_alternating_geometric_means(
    spark, odd_dir
):
    laps = run_sql_definition("current_laps", odd_dir).to_pandas()
    best_times = (
        laps[laps.lap_time_ms.between(*PLAUSIBLE_LAP_MS)]
        .groupby([*SESSION, "driver"])
        .lap_time_ms.min()
    )
    log_best_times = np.log(
        best_times.unstack().dropna(thresh=2).dropna(axis="columns", how="all")
    )
    log_factors = 0
    for _ in range(10):
        log_factors = log_best_times.sub(
            (log_best_times - log_factors).mean(axis="columns"), axis="index"
        ).mean()

    actual = local(queries.driver_pace_rating(spark, odd_dir)).set_index("driver")
    assert dict(actual.sessions) == dict(log_best_times.count())
    assert dict(actual.pace_factor) == pytest.approx(
        dict(np.exp(log_factors)), rel=1e-9
    )


def test_elo_ratings_match_sequential_monthly_updates(spark, odd_dir):
    races = (
        run_sql_definition("dim_race", odd_dir).to_pandas().dropna(subset="race_date")
    )
    results = (
        run_sql_definition("race_classification", odd_dir)
        .to_pandas()
        .merge(races, on=list(RACE_KEY))
    )
    results = results[results.groupby(list(RACE_KEY)).place.transform("size") > 1]
    ratings = peak_ratings = pd.Series(1500.0, results.driver.unique())
    for _, month_results in results.groupby(
        results.race_date.map(lambda day: day.replace(day=1))
    ):
        prev_ratings, ratings = ratings, ratings.copy()
        for _, race_results in month_results.groupby(list(RACE_KEY)):
            for driver, place in zip(race_results.driver, race_results.place):
                expected_score = 1 / (
                    1
                    + 10
                    ** (
                        (
                            prev_ratings[race_results.driver].drop(driver).mean()
                            - prev_ratings[driver]
                        )
                        / 400
                    )
                )
                ratings[driver] += 32 * (
                    (len(race_results) - place) / (len(race_results) - 1)
                    - expected_score
                )
        peak_ratings = np.maximum(peak_ratings, ratings)

    actual = local(queries.driver_elo_rating(spark, odd_dir)).set_index("driver")
    assert dict(actual.races) == dict(results.driver.value_counts())
    assert dict(actual.rating) == pytest.approx(dict(ratings), rel=1e-9)
    assert dict(actual.peak_rating) == pytest.approx(dict(peak_ratings), rel=1e-9)


def test_forecast_mae_beats_previous_lap_baseline_by_ten_percent(spark, sample_dir):
    predictions = local(queries.lap_time_forecast(spark, sample_dir))
    assert (
        len(predictions) > 5000
        and (predictions.race_round % HOLDOUT_MODULUS == 0).all()
    )
    mae = (
        predictions[["predicted_ms", "previous_ms"]]
        .sub(predictions.lap_time_ms, axis="index")
        .abs()
        .mean()
    )
    assert mae.predicted_ms < 0.9 * mae.previous_ms


def test_pit_stop_prediction_auc_exceeds_threshold(spark, sample_dir):
    predictions = local(queries.pit_stop_prediction(spark, sample_dir))
    num_positives = predictions.changes_tire.sum()
    num_negatives = (~predictions.changes_tire).sum()
    auc = (
        predictions.stop_probability.rank()[predictions.changes_tire].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert num_positives >= 30 and auc > 0.85


@pytest.mark.parametrize(
    ("examples", "first_unknown_lap"),
    [(forecast.forecast_examples, 6), (stops.stop_examples, 7)],
)
def test_features_do_not_leak_future_laps(spark, odd_dir, examples, first_unknown_lap):
    laps = load(spark, odd_dir, "lap_times").where(
        F.col("lap_time_ms").between(80_000, 200_000)
    )
    delay = F.when(F.col("lap_number") >= first_unknown_lap, 40_000).otherwise(0)
    perturbed_laps = laps.withColumns(
        {name: F.col(name) + delay for name in ("lap_time_ms", *SECTOR_COLUMNS)}
    )
    expected, actual = (
        examples(df).where(F.col("lap_number") == 6).drop("lap_time_ms")
        for df in (laps, perturbed_laps)
    )
    assert sorted(expected.collect()) == sorted(actual.collect()) != []


def test_compound_classifier_beats_majority_class_baseline(spark, sample_dir):
    predictions = local(queries.compound_classifier(spark, sample_dir))
    holdout = predictions[predictions.held_out]
    accuracy = (holdout.predicted_compound == holdout.tire_compound).mean()
    assert accuracy > holdout.tire_compound.value_counts(normalize=True).max() + 0.05


def test_compound_classifier_excludes_holdout_from_training(spark, tmp_path):
    laps = [
        lap(compound="HARD"),
        lap(number=3, compound="?"),
        lap(compound="WET", race_round=HOLDOUT_MODULUS),
    ]
    predictions = queries.compound_classifier(
        spark, write_tables(tmp_path, lap_times=laps)
    )
    assert values(predictions, "held_out", "tire_compound") == [
        (False, "?"),
        (True, "WET"),
    ]
    assert values(predictions, "predicted_compound") == ["HARD", "HARD"]


def test_models_score_all_eligible_laps_in_edge_case_data(spark, odd_dir):
    current_laps = (
        run_sql_definition("current_laps", odd_dir)
        .to_pandas()
        .sort_values("lap_number")
    )
    holdout = current_laps[
        (current_laps.session == "R") & (current_laps.race_round % HOLDOUT_MODULUS == 0)
    ]
    driver_key = [*RACE_KEY, "driver"]

    plausible_laps = holdout[holdout.lap_time_ms.between(*PLAUSIBLE_LAP_MS)].set_index(
        "record_id"
    )
    forecasts = local(queries.lap_time_forecast(spark, odd_dir)).set_index("record_id")
    assert dict(forecasts.previous_ms) == dict(
        plausible_laps.groupby(driver_key).lap_time_ms.shift().dropna()
    )
    assert forecasts.predicted_ms.between(1, 10**7).all()

    next_laps = holdout.groupby(driver_key).shift(-1)
    is_example = (
        next_laps.lap_number == holdout.lap_number + 1
    ) & next_laps.tire_compound.notna()
    stop_predictions = local(queries.pit_stop_prediction(spark, odd_dir))
    assert sorted(stop_predictions.record_id) == sorted(
        holdout.record_id[is_example & holdout.tire_compound.notna()]
    )
    assert stop_predictions.stop_probability.between(0, 1).all()

    laps = stored_laps(odd_dir)
    needs_prediction = ~laps.tire_compound.isin(COMPOUNDS) | (
        laps.race_round % HOLDOUT_MODULUS == 0
    )
    compound_predictions = local(queries.compound_classifier(spark, odd_dir))
    assert sorted(compound_predictions.record_id) == sorted(
        laps.record_id[needs_prediction]
    )
    assert compound_predictions.predicted_compound.isin(COMPOUNDS).all()

    scores = local(queries.lap_anomaly_scores(spark, odd_dir))
    assert (
        sorted(scores.record_id) == sorted(laps.record_id)
        and np.isfinite(scores.anomaly_score).all()
    )


def test_style_indexes_match_reference_and_clusters_are_compact(spark, sample_dir):
    laps = stored_laps(sample_dir)
    sectors = laps[list(SECTOR_COLUMNS)]
    laps = laps[
        (sectors > 0).all(axis="columns")
        & ((sectors.sum(axis="columns") - laps.lap_time_ms).abs() <= 1)
    ]
    shares = laps[list(SECTOR_COLUMNS)].div(laps.lap_time_ms, axis="index")
    indexes = shares / shares.groupby(
        [laps[key] for key in SESSION], dropna=False
    ).transform("mean")
    expected = indexes.groupby(laps.driver).mean()[laps.groupby("driver").size() >= 10]

    actual = (
        local(queries.driver_style_clusters(spark, sample_dir))
        .set_index("driver")
        .sort_index()
    )
    points = actual.filter(like="_index")
    assert points.to_numpy() == pytest.approx(expected.to_numpy(), rel=1e-9)
    centroids = points.groupby(actual.cluster_id).mean()
    squared_distances = centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis="columns"), axis="columns"
    )
    assert (squared_distances.idxmin() == actual.cluster_id).mean() >= 0.95
    assert (
        squared_distances.min().sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_anomaly_detection_flags_timing_faults_but_not_pit_stops_or_slow_laps(
    spark, sample_dir
):
    laps = load(spark, sample_dir, "lap_times")
    # Simulate a missed timing beam: triple the sector 2 time and adjust the lap time to match.
    is_faulty = (
        (F.col("lap_number") == 7)
        & F.col("record_id").startswith("0")
        & (F.col("sector2_ms") > 0)
    )
    extra_ms = F.when(is_faulty, F.col("sector2_ms") * 2).otherwise(0)
    signals = anomalies.lap_signals(
        laps.withColumns(
            {name: F.col(name) + extra_ms for name in ("sector2_ms", "lap_time_ms")}
        )
    )
    scores = anomalies.NormalRanges.fit(signals).score(signals)

    sector_sum_matches = (
        F.abs(sum(map(F.col, SECTOR_COLUMNS)) - F.col("lap_time_ms")) <= 1
    )
    suspect_rate = F.avg(F.col("suspect").cast("int"))
    rate_by_fault = dict(
        scores.where(sector_sum_matches).groupBy(is_faulty).agg(suspect_rate).collect()
    )
    assert rate_by_fault[True] > 0.95 and rate_by_fault[False] < 0.005


def test_wear_and_fuel_effects_are_identifiable_only_when_pit_laps_differ(spark):
    def make_race_laps(
        race_round: int, driver: str, base_ms: int, pit_lap: int
    ) -> list[dict]:
        stints = [
            ("SOFT", 0, 120, range(1, pit_lap + 1)),
            ("HARD", 700, 40, range(pit_lap + 1, 25)),
        ]
        return [
            lap(
                driver,
                n,
                base_ms + offset_ms + wear_rate * age - 30 * n + (age == 0) * 20_000,
                compound,
                race_round=race_round,
            )
            for compound, offset_ms, wear_rate, lap_numbers in stints
            for age, n in enumerate(lap_numbers)
        ]

    staggered_stop_laps = [
        *make_race_laps(1, "A", 90_000, 8),
        *make_race_laps(1, "B", 91_000, 14),
        lap("A", 4, 0, event_timestamp=timestamp_at(1)),
    ]
    same_stop_laps = [
        *make_race_laps(2, "A", 70_000, 10),
        *make_race_laps(2, "B", 71_000, 10),
    ]
    laps = make_dataframe(
        spark,
        SILVER_SCHEMA,
        [
            *staggered_stop_laps,
            *same_stop_laps,
            *make_race_laps(3, "A", 80_000, 5),
            lap("C", compound=None),
        ],
    )
    race_schema = (
        "race_year int, race_round int, circuit_id bigint, circuit_name string"
    )
    estimates = wear.wear_by_circuit(
        laps, table(spark, race_schema, [(2026, 1, 1, "Ring"), (2026, 2, 2, "Park")])
    )
    assert values(
        estimates, "circuit_id", "tire_compound", "wear_ms_per_lap", "fuel_ms_per_lap"
    ) == [
        (1, "HARD", pytest.approx(40), pytest.approx(-30)),
        (1, "SOFT", pytest.approx(120), pytest.approx(-30)),
        (2, "HARD", None, None),
        (2, "SOFT", None, None),
    ]

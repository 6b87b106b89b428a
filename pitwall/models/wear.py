"""Estimate tire wear per circuit, corrected for fuel burn.

Tire age and fuel load are collinear within a stint. They can be separated across stints, because a
pit stop resets tire age but not fuel load. One least-squares model is fitted per circuit:

    lap time = driver-race fixed effect + fuel * lap number
               + compound offset + compound wear * tire age

Fixed effects are removed by mean-centering each driver's laps. The remaining terms are aggregated into
the normal equations before the shuffle, so each circuit reduces to one small row regardless of lap count.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_race_laps
from pitwall.analytics.pace import QUICK_LAP_PERCENT
from pitwall.analytics.tires import STINT_KEY, assign_stint_numbers
from pitwall.operators.joins import null_safe_join
from pitwall.plans.quality import has_plausible_time
from pitwall.schemas import COMPOUNDS, RACE_KEY, SESSION_DRIVER_KEY

_WEAR = [f"wear_{compound}" for compound in COMPOUNDS]
_TERMS = ["fuel", *_WEAR, *(f"offset_{compound}" for compound in COMPOUNDS)]


def wear_by_circuit(laps: DataFrame, race_circuits: DataFrame) -> DataFrame:
    """Estimate `wear_ms_per_lap` per circuit and compound, and each circuit's (negative) `fuel_ms_per_lap`.

    A coefficient is null if it is not identifiable, e.g. when all drivers pitted on the same lap.
    """
    # Lap time comes last, so the last column of the matrix is the right-hand side of the equations.
    term_pairs = combinations_with_replacement([*_TERMS, "lap_time_ms"], 2)
    equations = (
        null_safe_join(_centred_terms(laps), race_circuits, RACE_KEY)
        .groupBy("circuit_id", "circuit_name")
        .agg(
            F.array(
                *(F.sum(F.col(left) * F.col(right)) for left, right in term_pairs)
            ).alias("moments"),
            *(
                F.count_if(F.col("tire_compound") == compound).alias(compound)
                for compound in COMPOUNDS
            ),
        )
    )
    compound_structs = [
        F.struct(
            F.lit(compound).alias("tire_compound"),
            F.col(compound).alias("laps_used"),
            F.col("fit")[_TERMS.index(wear_term)].alias("wear_ms_per_lap"),
            F.col("fit")[_TERMS.index("fuel")].alias("fuel_ms_per_lap"),
        )
        for compound, wear_term in zip(COMPOUNDS, _WEAR)
    ]
    return (
        equations.withColumn(
            "fit", _solve_normal_equations(F.col("moments"), len(_TERMS))
        )
        .select("circuit_id", "circuit_name", F.inline(F.array(*compound_structs)))
        .where(F.col("laps_used") > 0)
    )


def _centred_terms(laps: DataFrame) -> DataFrame:
    """Return the regression terms for clean race laps, mean-centered per driver and race."""
    stint_window = Window.partitionBy(*STINT_KEY)
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY)
    lap_number = F.col("lap_number").cast("double")
    compound = F.col("tire_compound")
    lap_time = F.when(has_plausible_time(), F.col("lap_time_ms"))
    # Exclude each stint's first and last laps, which pass through the pit lane.
    is_mid_stint = (lap_number > F.min(lap_number).over(stint_window)) & (
        lap_number < F.max(lap_number).over(stint_window)
    )
    is_quick = lap_time * 100 <= F.min(lap_time).over(stint_window) * QUICK_LAP_PERCENT
    clean_laps = (
        assign_stint_numbers(get_current_race_laps(laps))
        .withColumns(
            {
                "tire_age": lap_number - F.min(lap_number).over(stint_window),
                "undisturbed": is_mid_stint & is_quick,
            }
        )
        .where(F.col("undisturbed") & compound.isin(*COMPOUNDS))
    )

    terms = {"fuel": lap_number, "lap_time_ms": F.col("lap_time_ms")}
    for name in COMPOUNDS:
        terms[f"offset_{name}"] = (compound == name).cast("double")
        terms[f"wear_{name}"] = terms[f"offset_{name}"] * F.col("tire_age")
    return clean_laps.select(
        *RACE_KEY,
        compound,
        *(
            (term - F.avg(term).over(driver_window)).alias(name)
            for name, term in terms.items()
        ),
    )


def _solve_normal_equations(moments: Column, num_terms: int) -> Column:
    """Solve normal equations packed as an upper triangle, returning null for unidentifiable coefficients."""

    def solve_system(triangle: np.ndarray) -> list[float | None]:
        matrix = np.zeros((num_terms + 1, num_terms + 1))
        matrix[np.triu_indices(num_terms + 1)] = triangle
        matrix += np.triu(matrix, 1).T
        gram, rhs = matrix[:-1, :-1], matrix[:-1, -1]
        gram_pinv = np.linalg.pinv(gram, rcond=1e-11, hermitian=True)
        identifiable_mask = np.isclose(np.diag(gram_pinv @ gram), 1, rtol=0, atol=1e-6)
        return [
            coef if is_identifiable else None
            for coef, is_identifiable in zip(gram_pinv @ rhs, identifiable_mask)
        ]

    @F.pandas_udf("array<double>")
    def solve_batch(triangles: pd.Series) -> pd.Series:
        return triangles.map(solve_system)

    return solve_batch(moments)

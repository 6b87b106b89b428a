"""Lap reports by race, circuit and team. Laps are aggregated or filtered before joining to dimensions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_laps, get_current_race_laps
from pitwall.analytics.pace import combined_pace_aggregates, compute_driver_totals
from pitwall.dimensions.drivers import normalize_roster, join_as_of_race_date
from pitwall.dimensions.races import (
    get_latest_calendar_entries,
    get_race_circuits,
    build_race_dimension,
)
from pitwall.functions.numbers import positive_or_null
from pitwall.operators.joins import null_safe_join
from pitwall.operators.picks import top_n_per_key
from pitwall.operators.sliced_window import group_sum, sliced_rank, sliced_window
from pitwall.plans.gold import gold_measures
from pitwall.plans.quality import has_plausible_time
from pitwall.schemas import (
    COMPOUNDS,
    QUALIFYING_SESSION,
    RACE_KEY,
    RACE_DRIVER_KEY,
    SESSION,
    SESSION_DRIVER_KEY,
)
from pitwall.scratch import stage

_DRIVERS_PER_JOIN_BLOCK = 256


def enrich_driver_pace(
    laps: DataFrame, calendar: DataFrame, circuits: DataFrame, roster: DataFrame
) -> DataFrame:
    """Enrich driver pace with the race, circuit, driver name and team as of race day, and average speed."""
    measures = ("avg_lap_time_ms", "fastest_lap_ms", "laps_completed")
    pace = laps.groupBy(*SESSION_DRIVER_KEY).agg(*gold_measures(measures))
    race_columns = ("race_name", "race_date", "circuit_name")
    races = build_race_dimension(calendar, circuits).select(
        *RACE_KEY, *race_columns, "length_m"
    )
    speed = 3600.0 * F.col("length_m") / positive_or_null(F.col("avg_lap_time_ms"))
    return join_as_of_race_date(pace, races, roster).select(
        *SESSION_DRIVER_KEY,
        *race_columns,
        "full_name",
        "team",
        *measures,
        speed.alias("avg_speed_kph"),
    )


def _with_team(facts: DataFrame, calendar: DataFrame, roster: DataFrame) -> DataFrame:
    race_dates = get_latest_calendar_entries(calendar).select(*RACE_KEY, "race_date")
    return join_as_of_race_date(facts, race_dates, roster).select(
        *facts.columns, "team"
    )


def compute_team_pace(
    laps: DataFrame, calendar: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute each team's pace and rank per session. Drivers with no team on race day form an unranked null team."""
    teams = (
        _with_team(compute_driver_totals(laps), calendar, roster)
        .groupBy(*SESSION, "team")
        .agg(*combined_pace_aggregates())
        .withColumn("is_team", F.isnotnull("team"))
    )
    ranked = sliced_rank(
        stage(teams), [*SESSION, "is_team"], "avg_lap_time_ms", "team", "pace_rank"
    )
    pace_rank = F.when(F.col("is_team"), F.col("pace_rank")).alias("pace_rank")
    return ranked.select(
        *SESSION,
        "team",
        "drivers",
        "laps",
        "avg_lap_time_ms",
        "fastest_lap_ms",
        pace_rank,
    )


def compare_teammate_qualifying(
    laps: DataFrame, calendar: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute head-to-head qualifying wins and the average time gap per season and teammate pair.

    The output needs every teammate pair, so the self-join is not wasted work. To limit skew, very large
    teams are salted into blocks, each of which is joined to the rest of the team in a separate task.
    """
    best_times = (
        get_current_laps(laps, QUALIFYING_SESSION)
        .filter(F.col("lap_time_ms") > 0)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(F.min("lap_time_ms").alias("best"))
    )
    race_team_key = [*RACE_KEY, "team"]
    entrants = stage(
        _with_team(best_times, calendar, roster).filter(F.isnotnull("team"))
    )
    with_team_size = sliced_window(
        entrants, race_team_key, ["driver"], size=group_sum(F.lit(1))
    ).filter(F.col("size") > 1)
    num_blocks = F.ceil(F.col("size") / _DRIVERS_PER_JOIN_BLOCK)

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        suffixed_columns = (
            F.col(name).alias(f"{name}_{suffix}") for name in ("driver", "best")
        )
        return with_team_size.select(
            *race_team_key, block.alias("block"), *suffixed_columns
        )

    salted = build_join_side("a", F.pmod(F.xxhash64("driver"), num_blocks))
    replicated = build_join_side("b", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    gap = F.col("best_a") - F.col("best_b")
    return (
        salted.join(replicated, [*race_team_key, "block"])
        .filter(F.col("driver_a") < F.col("driver_b"))
        .groupBy("race_year", "team", "driver_a", "driver_b")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(gap < 0).alias("a_faster"),
            F.count_if(gap > 0).alias("b_faster"),
            F.avg(gap).alias("avg_gap_ms"),
        )
    )


def get_fastest_laps_by_circuit(
    laps: DataFrame, calendar: DataFrame, circuits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` fastest current race laps per circuit, excluding implausible lap times."""
    lap_columns = (
        "record_id",
        *RACE_DRIVER_KEY,
        "lap_number",
        "lap_time_ms",
        "tire_compound",
    )
    order_by = ["lap_time_ms", "record_id"]
    # A circuit's top N laps are a subset of its races' top N laps, so only those need to be joined.
    candidates = top_n_per_key(
        get_current_race_laps(laps).filter(has_plausible_time()),
        RACE_KEY,
        order_by,
        top_n,
    )
    with_circuit = candidates.select(*lap_columns).join(
        get_race_circuits(calendar, circuits), list(RACE_KEY)
    )
    ranked = top_n_per_key(with_circuit, ["circuit_id"], order_by, top_n)
    return ranked.select("circuit_id", "circuit_name", "place", *lap_columns)


def compute_compound_gaps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each compound pair per circuit, using median lap times of drivers who ran both in a session."""
    compound = F.col("tire_compound")
    medians = (
        get_current_laps(laps)
        .filter((F.col("lap_time_ms") > 0) & compound.isin(*COMPOUNDS))
        .groupBy(*SESSION_DRIVER_KEY, compound)
        .agg(F.median("lap_time_ms").alias("median_ms"))
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            *(
                F.max(F.when(compound == name, F.col("median_ms"))).alias(name)
                for name in COMPOUNDS
            )
        )
    )
    pairs = [
        F.struct(
            F.lit(compound_a).alias("compound_a"),
            F.lit(compound_b).alias("compound_b"),
            F.col(compound_a).alias("a_ms"),
            F.col(compound_b).alias("b_ms"),
        )
        for compound_a, compound_b in combinations(sorted(COMPOUNDS), 2)
    ]
    comparisons = medians.select(*RACE_KEY, F.inline(F.array(*pairs))).dropna(
        subset=["a_ms", "b_ms"]
    )
    return (
        null_safe_join(
            comparisons, get_latest_calendar_entries(calendar), RACE_KEY, "left"
        )
        .groupBy("circuit_id", "compound_a", "compound_b")
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(F.col("a_ms") < F.col("b_ms")).alias("a_faster"),
            F.avg(F.col("a_ms") / F.col("b_ms")).alias("avg_ratio"),
        )
    )


def find_orphan_keys(
    laps: DataFrame, calendar: DataFrame, circuits: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find drivers, races and circuits referenced by laps but missing from the roster, calendar or circuit table."""
    aggregates = (
        F.count("*").alias("laps"),
        F.min("event_timestamp").alias("first_event_at"),
    )
    orphan_drivers = (
        laps.groupBy("driver")
        .agg(*aggregates)
        .join(
            normalize_roster(roster).select("driver").distinct(), "driver", "left_anti"
        )
        .withColumn("problem", F.lit("unknown_driver"))
    )
    race_problem = F.when(F.isnull("entries"), "unknown_race").when(
        F.isnull("circuit_name"), "unknown_circuit"
    )
    orphan_races = (
        laps.groupBy(*RACE_KEY)
        .agg(*aggregates)
        .join(build_race_dimension(calendar, circuits), list(RACE_KEY), "left")
        .select(race_problem.alias("problem"), *RACE_KEY, "laps", "first_event_at")
        .filter(F.isnotnull("problem"))
    )
    orphans = orphan_drivers.unionByName(orphan_races, allowMissingColumns=True)
    return orphans.select("problem", "driver", *RACE_KEY, "laps", "first_event_at")

"""Current and historical driver dimensions, built from the roster change feed.

Each roster row is a full snapshot of a driver, effective from `valid_from`. If a driver has several
rows for the same day, the last one recorded takes precedence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import clean_code
from pitwall.operators.components import component_roots
from pitwall.operators.joins import join_as_of, null_safe_join
from pitwall.operators.picks import first_per_key
from pitwall.schemas import RACE_KEY
from pitwall.scratch import stage
from pitwall.sources.tables import Table

ATTRIBUTES = ("full_name", "team", "country")


def normalize_roster(roster: DataFrame) -> DataFrame:
    """Add a `driver` code normalized to match silver, and drop rows where it is null or empty."""
    return roster.withColumn("driver", clean_code(F.col("driver_code"))).filter(
        F.col("driver") != ""
    )


def _get_dated_changes(roster: DataFrame) -> DataFrame:
    dated_changes = normalize_roster(roster).filter(F.isnotnull("valid_from"))
    return dated_changes.select("driver", *ATTRIBUTES, "valid_from", "change_id")


def get_daily_states(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster to the latest change per driver and `valid_from` date."""
    return first_per_key(
        _get_dated_changes(roster), ["driver", "valid_from"], [F.desc("change_id")]
    ).drop("change_id")


def upsert_drivers(changes: DataFrame, dimension: Table) -> None:
    """Upsert a batch of roster changes into the dimension table, which holds each driver's latest state.

    Existing and incoming rows are compared by `valid_from` and `change_id`, so a late-arriving change
    never overwrites a newer state, and batches can be replayed or applied in any order.
    """
    candidates = _get_dated_changes(changes).withColumn(
        "first_valid_from", F.col("valid_from")
    )
    if dimension.exists():
        candidates = candidates.unionByName(
            dimension.read(matching=candidates.select("driver").distinct())
        )
    latest_state = F.max_by(
        F.struct(*ATTRIBUTES, "valid_from", "change_id"),
        F.struct("valid_from", "change_id"),
    )
    merged = candidates.groupBy("driver").agg(
        latest_state.alias("newest"),
        F.min("first_valid_from").alias("first_valid_from"),
    )
    dimension.upsert(
        merged.select("driver", "newest.*", "first_valid_from"), ["driver"]
    )


def build_driver_history(roster: DataFrame) -> DataFrame:
    """Build the SCD Type 2 driver history, merging consecutive identical states. `valid_to` is exclusive."""
    driver_window = Window.partitionBy("driver").orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    valid_to = F.lead("valid_from").over(driver_window)
    return (
        get_daily_states(roster)
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(driver_window)))
        .filter("changed")
        .select(
            "driver",
            F.row_number().over(driver_window).alias("version_no"),
            *ATTRIBUTES,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def join_as_of_race_date(
    facts: DataFrame, races: DataFrame, roster: DataFrame
) -> DataFrame:
    """Join `facts` to `races` and to the driver's state as of `race_date`, without adding or dropping rows."""
    facts_with_race = stage(null_safe_join(facts, races, RACE_KEY, "left"))
    return join_as_of(
        facts_with_race,
        get_daily_states(roster),
        ["driver"],
        at="race_date",
        valid_from="valid_from",
    )


def find_teammate_networks(roster: DataFrame) -> DataFrame:
    """Find connected components of drivers linked by shared teams, each identified by its minimum driver code."""
    memberships = stage(normalize_roster(roster).select("driver", "team").distinct())
    team_members = memberships.filter(F.isnotnull("team"))
    # One edge from each member to a team anchor yields the same components as an edge for every pair.
    anchors = team_members.groupBy("team").agg(F.min("driver").alias("anchor"))
    roots = component_roots(
        null_safe_join(team_members, anchors, ["team"]).select("driver", "anchor")
    )

    network_sizes = roots.groupBy(F.col("root").alias("network_id")).agg(
        (F.count("*") + 1).alias("network_size")
    )
    network_members = (
        memberships.groupBy("driver")
        .agg(F.count("team").alias("teams"))
        .join(roots.withColumnRenamed("node", "driver"), "driver", "left")
        .withColumn("network_id", F.coalesce("root", "driver"))
    )
    with_network_size = null_safe_join(
        network_members, network_sizes, ["network_id"], "left"
    ).fillna(1, ["network_size"])
    return with_network_size.select("driver", "network_id", "network_size", "teams")

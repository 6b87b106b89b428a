"""The three gold tables: driver pace, tyre performance and sector analysis.

All silver rows are aggregated, including every version of a corrected lap. Strings are compared
exactly, and null keys form their own groups.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import SECTOR_COLUMNS, SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import scratch_scope, stage
from pitwall.sources.tables import Table

# Silver columns required to build gold.
GOLD_INPUT_COLUMNS = (
    *SESSION_DRIVER_KEY,
    "tire_compound",
    "lap_time_ms",
    *SECTOR_COLUMNS,
)

_SESSION_COMPOUND = (*SESSION, "tire_compound")


def _measures() -> dict[str, Column]:
    return {
        "avg_lap_time_ms": F.avg("lap_time_ms"),
        "fastest_lap_ms": F.min("lap_time_ms"),
        "lap_std_dev_ms": F.stddev_samp("lap_time_ms"),
        "laps_completed": F.count("*"),
        "laps_run": F.count("*"),
        **{f"avg_{sector}": F.avg(sector) for sector in SECTOR_COLUMNS},
    }


def gold_measures(names: Iterable[str] | None = None) -> list[Column]:
    """Return the named gold aggregate expressions, or all of them by default."""
    measures = _measures()
    return [measures[name].alias(name) for name in names or measures]


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its name, grouping keys and measures."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    def aggregate(self, laps: DataFrame) -> DataFrame:
        """Aggregate silver laps for this table only."""
        return laps.groupBy(*self.keys).agg(*gold_measures(self.measures))

    def from_totals(self, aggregates: DataFrame) -> DataFrame:
        """Select this table's rows and columns from the output of `aggregate_gold`."""
        table_rows = aggregates.filter(F.col("per_driver") == ("driver" in self.keys))
        return table_rows.select(*self.keys, *self.measures)


DRIVER_PACE = GoldTable(
    "driver_pace",
    SESSION_DRIVER_KEY,
    ("avg_lap_time_ms", "fastest_lap_ms", "lap_std_dev_ms", "laps_completed"),
)
TIRE_PERFORMANCE = GoldTable(
    "tire_performance", _SESSION_COMPOUND, ("avg_lap_time_ms", "laps_run")
)
SECTOR_ANALYSIS = GoldTable(
    "sector_analysis",
    SESSION_DRIVER_KEY,
    tuple(f"avg_{sector}" for sector in SECTOR_COLUMNS),
)
GOLD_TABLES = (DRIVER_PACE, TIRE_PERFORMANCE, SECTOR_ANALYSIS)


def aggregate_gold(laps: DataFrame) -> DataFrame:
    """Compute the aggregates for all three tables with one scan and one shuffle. Also supports streams."""
    grouped = laps.groupingSets(
        [SESSION_DRIVER_KEY, _SESSION_COMPOUND], *SESSION_DRIVER_KEY, "tire_compound"
    )
    return grouped.agg(
        (F.grouping("driver") == 0).alias("per_driver"), *gold_measures()
    )


class GoldFolder:
    """Storage for the gold tables, each in a subfolder named after the table."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = path

    def table(self, spec: GoldTable) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", bucket_by=SESSION)

    def exists(self) -> bool:
        return all(self.table(spec).exists() for spec in GOLD_TABLES)

    def overwrite(self, aggregates: DataFrame, num_files: int | None = None) -> None:
        """Overwrite all three tables with the output of `aggregate_gold`."""
        self._write_each(
            aggregates, lambda spec, df: self.table(spec).overwrite(df, num_files)
        )

    def upsert(self, aggregates: DataFrame) -> None:
        """Upsert the output of `aggregate_gold` into all three tables, leaving other groups unchanged."""
        self._write_each(
            aggregates,
            lambda spec, df: self.table(spec).replace(df.select(*spec.keys), df),
        )

    def replace_sessions(self, sessions: DataFrame, aggregates: DataFrame) -> None:
        """Replace the given sessions' rows in all three tables with their `aggregate_gold` output."""
        self._write_each(
            aggregates, lambda spec, df: self.table(spec).replace(sessions, df)
        )

    def stacked(self) -> DataFrame:
        """Union the three tables, with a `gold_table` column identifying each row's source."""
        labelled_dfs = (
            self.table(spec).read().withColumn("gold_table", F.lit(spec.name))
            for spec in GOLD_TABLES
        )
        unioned = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
        )
        return unioned.select(
            "gold_table", *SESSION_DRIVER_KEY, "tire_compound", *_measures()
        )

    @scratch_scope()
    def _write_each(
        self, aggregates: DataFrame, write: Callable[[GoldTable, DataFrame], None]
    ) -> None:
        """Compute the aggregates once and write the tables concurrently, as none alone saturates a cluster."""
        aggregates = stage(aggregates)
        with ThreadPoolExecutor(len(GOLD_TABLES)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write),
                    spec,
                    spec.from_totals(aggregates),
                )
                for spec in GOLD_TABLES
            ]
        for future in futures:
            future.result()


def rebuild_gold(
    laps: DataFrame, gold: GoldFolder, num_files: int | None = None
) -> None:
    """Overwrite the gold tables from all silver laps."""
    gold.overwrite(aggregate_gold(laps), num_files)

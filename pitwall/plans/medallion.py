"""Jobs that span the medallion layers: full run, incremental refresh and session backfill."""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.extract import is_incomplete, publish_laps
from pitwall.plans.gold import GoldFolder, aggregate_gold, rebuild_gold
from pitwall.plans.silver import SilverTable, merge_into_silver, rebuild_silver
from pitwall.schemas import SESSION
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.shard_names import DEFAULT_PREFIX
from pitwall.sources.tables import Table
from pitwall.sources.topics import LATEST, Topic
from pitwall.streaming.ingest import BronzeConsumer

_log = logging.getLogger(__name__)


class Lakehouse:
    """The layers under one root path: `bronze`, `silver/lap_times`, `gold/<table>` and `quarantine/<name>`."""

    def __init__(
        self, spark: SparkSession, root: object, shard_prefix: str = DEFAULT_PREFIX
    ):
        self.root = root
        self.bronze = BronzeFolder(spark, f"{root}/bronze", shard_prefix)
        self.silver = SilverTable(spark, f"{root}/silver/lap_times")
        self.gold = GoldFolder(spark, f"{root}/gold")
        self.rejected_records = Table(spark, f"{root}/quarantine/records")
        self.failed_laps = Table(spark, f"{root}/quarantine/laps")
        self.undecodable_messages = Table(spark, f"{root}/quarantine/messages")


def new_run_id() -> str:
    """Generate a run ID from the current UTC time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def run_consumer(topic: Topic, bronze: BronzeFolder, run_id: str) -> BronzeConsumer:
    """Create a consumer for one run, with its own consumer group and files, starting at the latest offsets."""
    return BronzeConsumer(
        topic, bronze, group=f"bronze-{run_id}", start=LATEST, run_id=run_id
    )


def publish_and_land(source_laps: DataFrame, consumer: BronzeConsumer) -> None:
    """Publish laps to the consumer's topic and ingest them into its bronze folder.

    The consumer runs first to set its starting offsets, so it misses no laps even when starting from `latest`.
    """
    consumer.run()
    publish_laps(source_laps, consumer.topic)
    consumer.run()


def delivery_report(source_laps: DataFrame, records: DataFrame) -> DataFrame:
    """Count complete source laps `sent` and bronze records `landed` per session, with partition and offset range."""
    sent_laps = source_laps.filter(~is_incomplete()).select(
        *SESSION, F.lit(True).alias("is_source")
    )
    return (
        sent_laps.unionByName(records, allowMissingColumns=True)
        .groupBy(*SESSION)
        .agg(
            F.count("is_source").alias("sent"),
            F.count_if(F.isnull("is_source")).alias("landed"),
            F.min("_kafka_partition").alias("msg_partition"),
            F.min("_kafka_offset").alias("first_offset"),
            F.max("_kafka_offset").alias("last_offset"),
        )
    )


def run_medallion(
    source_laps: DataFrame,
    topic: Topic,
    lake: Lakehouse,
    run_id: str | None = None,
    num_files: int | None = None,
    retry_delay_seconds: float = 0,
) -> None:
    """Ingest the source laps, then rebuild silver, then gold.

    A failed stage is retried once; a second failure is raised and downstream stages do not run.
    Laps republished by a retry or another run keep their IDs and are deduplicated.
    """
    run_id = run_id or new_run_id()
    stages: dict[str, Callable[[], None]] = {
        "ingest": lambda: publish_and_land(
            source_laps, run_consumer(topic, lake.bronze, run_id)
        ),
        "silver": lambda: rebuild_silver(lake.bronze, lake.silver, num_files),
        "gold": lambda: rebuild_gold(lake.silver.read(), lake.gold, num_files),
    }
    for name, run_stage in stages.items():
        try:
            run_stage()
        except Exception:
            _log.warning(
                "the %s stage failed and is tried once more", name, exc_info=True
            )
            time.sleep(retry_delay_seconds)
            run_stage()


def refresh_gold(lake: Lakehouse) -> None:
    """Recompute gold for the sessions that any job has changed in silver since the last refresh."""

    def recompute(sessions: DataFrame) -> None:
        lake.gold.replace_sessions(
            sessions, aggregate_gold(lake.silver.read(matching=sessions))
        )

    if not lake.gold.exists():
        lake.silver.changed_sessions.note(lake.silver.read().select(*SESSION))
    lake.silver.changed_sessions.catch_up(recompute)


def add_new_laps(records: DataFrame, lake: Lakehouse) -> DataFrame:
    """Insert bronze records whose IDs are not yet in silver, refresh gold, and return the inserted laps."""
    new_laps = merge_into_silver(records, lake.silver, only_new=True).drop("action")
    refresh_gold(lake)
    return new_laps


def backfill(source_laps: DataFrame, topic: Topic, lake: Lakehouse) -> DataFrame:
    """Load source laps, usually for one session, into existing silver and gold, and return the new laps."""
    run_id = new_run_id()
    publish_and_land(source_laps, run_consumer(topic, lake.bronze, run_id))
    return add_new_laps(lake.bronze.records(run_id), lake)

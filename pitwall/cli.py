"""Command-line interface with one subcommand per job, for use from a shell, `spark-submit` or a scheduler."""

import argparse
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.audits.bronze import find_offset_gaps
from pitwall.filesystem import Location
from pitwall.plans import (
    extract,
    gold,
    maintenance,
    medallion,
    quality,
    repairs,
    silver,
)
from pitwall.registry import QUERIES
from pitwall.scratch import scratch_scope
from pitwall.session import build_session
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.shard_names import DEFAULT_PREFIX
from pitwall.sources.topics import (
    DEFAULT_TOPIC,
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from pitwall.streaming import layers
from pitwall.streaming.appends import ShardTailer
from pitwall.streaming.ingest import DEFAULT_GROUP, BronzeConsumer
from pitwall.streaming.runner import finish

Arguments = argparse.Namespace


def _build_lakehouse(spark: SparkSession, args: Arguments) -> medallion.Lakehouse:
    return medallion.Lakehouse(spark, args.lake, args.prefix)


def _build_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.servers:
        return KafkaTopic(
            spark, args.servers, args.partitions, args.topic, args.batch_messages
        )
    return FolderTopic(
        spark, args.topic_folder, args.topic, args.partitions or 1, args.batch_files
    )


def _load_source_laps(spark: SparkSession, args: Arguments) -> DataFrame:
    laps = spark.read.parquet(args.source)
    if "LapTime" in laps.columns:
        laps = extract.from_export(laps)
    return extract.filter_session(laps, *args.session) if args.session else laps


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the timing source's laps to the topic."""
    extract.publish_laps(_load_source_laps(spark, args), _build_topic(spark, args))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land the topic's messages in bronze."""
    bronze = _build_lakehouse(spark, args).bronze
    consumer = BronzeConsumer(
        _build_topic(spark, args), bronze, args.group, args.start, args.run_id
    )
    print(consumer.run(args.interval, args.clear_session, args.idle))
    if args.recover:
        maintenance.recover_quarantine(consumer.quarantine(), bronze)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Publish the timing source's laps, land them in bronze, and show what was sent and landed per session."""
    bronze = _build_lakehouse(spark, args).bronze
    laps = _load_source_laps(spark, args)
    medallion.publish_and_land(
        laps,
        BronzeConsumer(
            _build_topic(spark, args), bronze, args.group, args.start, args.run_id
        ),
    )
    medallion.delivery_report(laps, bronze.records(args.run_id)).show()


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver from bronze, or merge one run's records into it."""
    lake = _build_lakehouse(spark, args)
    if args.run_id:
        silver.merge_into_silver(lake.bronze.records(args.run_id), lake.silver)
    else:
        silver.rebuild_silver(lake.bronze, lake.silver, args.files)
    if args.keep_rejects:
        lake.rejected_records.overwrite(
            silver.rejected_records(lake.bronze.records(args.run_id))
        )


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the three gold tables from silver."""
    lake = _build_lakehouse(spark, args)
    if args.gate is None:
        gold.rebuild_gold(lake.silver.read(), lake.gold, args.files)
    else:
        validation_results = quality.rebuild_validated_gold(
            lake.silver.read(), lake.gold, lake.failed_laps, args.gate, args.files
        )
        print(
            f"sessions held back: {validation_results.filter('NOT published').count()}"
        )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Publish, ingest, and rebuild silver and gold."""
    lake = _build_lakehouse(spark, args)
    laps = _load_source_laps(spark, args)
    topic = _build_topic(spark, args)
    medallion.run_medallion(
        laps, topic, lake, args.run_id, args.files, args.retry_delay
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Add the timing source's new laps to existing silver and gold."""
    lake = _build_lakehouse(spark, args)
    print(
        f"laps added: {medallion.backfill(_load_source_laps(spark, args), _build_topic(spark, args), lake).count()}"
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Add new bronze laps to silver, and refresh gold only for the sessions that changed in silver."""
    lake = _build_lakehouse(spark, args)
    print(
        f"laps added: {medallion.add_new_laps(lake.bronze.records(args.run_id), lake).count()}"
    )


def _live(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic through bronze, silver and gold in a single job."""
    consumer = layers.live_consumer(
        _build_topic(spark, args), _build_lakehouse(spark, args)
    )
    print(consumer.run(args.interval, idle_seconds=args.idle))


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep silver up to date as shards land in bronze."""
    lake = _build_lakehouse(spark, args)
    finish(
        layers.maintain_silver(
            lake.bronze.stream_records(args.batch_files), lake.silver, args.interval
        )
    )


def _tail(spark: SparkSession, args: Arguments) -> None:
    """Merge into silver the lines that another program has appended to bronze files since the last run."""
    lake = _build_lakehouse(spark, args)
    print(f"lines taken: {ShardTailer(lake.bronze, lake.silver).run_pass()}")


def _refill(spark: SparkSession, args: Arguments) -> None:
    """Backfill offset gaps in bronze from messages still retained in the topic."""
    lake = _build_lakehouse(spark, args)
    messages = _build_topic(spark, args).messages()
    gaps = find_offset_gaps(lake.bronze.records()).toDF(*repairs.GAP_KEY, "length")
    repairs.backfill_gaps(messages, repairs.messages_in_gaps(messages, gaps), lake)


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Compare gold with silver, and correct the groups that differ."""
    print(
        f"groups repaired: {repairs.repair_gold(_build_lakehouse(spark, args)).count()}"
    )


def _retract(spark: SparkSession, args: Arguments) -> None:
    """Delete one session from silver and gold, and copy bronze without it."""
    repairs.retract_session(
        _build_lakehouse(spark, args),
        BronzeFolder(spark, args.bronze_copy, args.prefix),
        *args.session,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of bronze, including the state that consumers need to resume there."""
    bronze_copy = BronzeFolder(spark, args.bronze_copy, args.prefix)
    maintenance.compact_bronze(
        _build_lakehouse(spark, args).bronze, bronze_copy, args.reroute
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export bronze, excluding cleared data, to a flat folder that other tools can read by shard name pattern."""
    _build_lakehouse(spark, args).bronze.export(Location(spark, args.to))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _parse_session_key(text: str) -> tuple[int, int, str]:
    race_year, race_round, session = text.split("/", 2)
    return int(race_year), int(race_round), session


_OPTIONS: dict[str, dict] = {
    "--lake": dict(required=True, help="root folder of bronze, silver and gold"),
    "--source": dict(required=True, help="Parquet export of the timing source"),
    "--session": dict(
        type=_parse_session_key,
        metavar="YEAR/ROUND/SESSION",
        help="take only this session, as in 2026/1/Q",
    ),
    "session": dict(type=_parse_session_key, metavar="YEAR/ROUND/SESSION"),
    "--topic": dict(default=DEFAULT_TOPIC, help="name of the topic"),
    "--partitions": dict(
        type=int, help="number of the topic's partitions; required with --servers"
    ),
    "--batch-messages": dict(
        type=int, default=1_000_000, help="most messages per batch from Kafka"
    ),
    "--batch-files": dict(
        type=int, default=1000, help="most files per batch from a folder"
    ),
    "--group": dict(
        default=DEFAULT_GROUP, help="consumer group whose progress is continued"
    ),
    "--start": dict(
        choices=(EARLIEST, LATEST), default=EARLIEST, help="where a new group starts"
    ),
    "--run-id": dict(help="the run whose bronze files are written or read"),
    "--clear-session": dict(
        metavar="SESSION",
        help="withdraw this session's shards before the group first reads",
    ),
    "--recover": dict(
        action="store_true",
        help="afterwards land the quarantined messages that can be repaired",
    ),
    "--interval": dict(
        help="keep running with a batch this often, as in '3 seconds'; default: drain and stop"
    ),
    "--idle": dict(
        type=float,
        default=math.inf,
        metavar="SECONDS",
        help="with --interval: stop when quiet this long",
    ),
    "--files": dict(type=int, help="files per table; default: sized by Spark"),
    "--keep-rejects": dict(
        action="store_true", help="also store the invalid records with their reasons"
    ),
    "--gate": dict(
        type=float,
        metavar="PERCENT",
        help="check laps first; hold back sessions with more failures",
    ),
    "--retry-delay": dict(
        type=float,
        default=120,
        metavar="SECONDS",
        help="wait before retrying a failed stage",
    ),
    "--bronze-copy": dict(
        required=True, metavar="FOLDER", help="empty folder for the new copy of bronze"
    ),
    "--reroute": dict(
        action="store_true",
        help="in that copy, move misplaced records to their proper shards",
    ),
    "--to": dict(
        required=True,
        metavar="FOLDER",
        help="where the flat copy goes; it must not exist yet",
    ),
    "name": dict(choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
    "--data": dict(required=True, help="folder of input tables"),
    "--output": dict(
        help="new Parquet folder for the result; default: print its first rows"
    ),
}
_TOPIC_OPTIONS = ("--topic", "--partitions", "--batch-messages", "--batch-files")
_CONSUMER_OPTIONS = ("--group", "--start", "--run-id", "--clear-session", "--recover")
_POLLING_OPTIONS = ("--interval", "--idle")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "publish": (_publish, ("--source", "--session", *_TOPIC_OPTIONS)),
    "ingest": (
        _ingest,
        ("--lake", *_TOPIC_OPTIONS, *_CONSUMER_OPTIONS, *_POLLING_OPTIONS),
    ),
    "deliver": (
        _deliver,
        (
            "--source",
            "--session",
            "--lake",
            *_TOPIC_OPTIONS,
            "--group",
            "--start",
            "--run-id",
        ),
    ),
    "silver": (_silver, ("--lake", "--files", "--run-id", "--keep-rejects")),
    "gold": (_gold, ("--lake", "--files", "--gate")),
    "run": (
        _run,
        (
            "--source",
            "--session",
            "--lake",
            *_TOPIC_OPTIONS,
            "--run-id",
            "--files",
            "--retry-delay",
        ),
    ),
    "backfill": (_backfill, ("--source", "--session", "--lake", *_TOPIC_OPTIONS)),
    "refresh": (_refresh, ("--lake", "--run-id")),
    "live": (_live, ("--lake", *_TOPIC_OPTIONS, *_POLLING_OPTIONS)),
    "follow": (_follow, ("--lake", "--batch-files", "--interval")),
    "tail": (_tail, ("--lake",)),
    "refill": (_refill, ("--lake", *_TOPIC_OPTIONS)),
    "repair": (_repair, ("--lake",)),
    "retract": (_retract, ("session", "--lake", "--bronze-copy")),
    "compact": (_compact, ("--lake", "--bronze-copy", "--reroute")),
    "export": (_export, ("--lake", "--to")),
    "query": (_query, ("name", "--data", "--output")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitwall", description="Race lap timing on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        command = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if "--topic" in options:
            transport = command.add_mutually_exclusive_group(required=True)
            transport.add_argument("--servers", help="Kafka bootstrap servers")
            transport.add_argument(
                "--topic-folder", help="folder that stands in for the topic"
            )
        if "--lake" in options:
            command.add_argument(
                "--prefix",
                default=DEFAULT_PREFIX,
                help="what the names of bronze shards begin with",
            )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "servers", None) and not args.partitions:
        parser.error(
            "--servers needs --partitions, for each partition is written by one task"
        )
    logging.basicConfig()
    logging.getLogger("pitwall").setLevel(logging.INFO)
    with scratch_scope():
        args.job(SparkSession.getActiveSession() or build_session(), args)

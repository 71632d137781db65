"""Index on-chain events with Spark, look after the event store, and query it."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from slotmill import plans
from slotmill.analytics.metrics import count_by
from slotmill.analytics.payloads import where_contains
from slotmill.catalog.registry import Catalog
from slotmill.indexing import adoption, maintenance, upgrades
from slotmill.indexing.backfill import Backfill, run_backfill
from slotmill.indexing.restore import restore_from_queue
from slotmill.indexing.transactions import payloads
from slotmill.session import build_session
from slotmill.sinks.catch_up import QueueTable, publish_unsent
from slotmill.sinks.database import Database
from slotmill.sinks.documents import export_events, import_events
from slotmill.sinks.store import EventStore
from slotmill.sinks.targets import open_target
from slotmill.sinks.topics import KafkaTopics, TopicFolder
from slotmill.sources import schemas
from slotmill.sources.frames import FrameLanding
from slotmill.sources.idl_folder import read_idl_files
from slotmill.sources.responses import ResponseLanding
from slotmill.sources.tables import read_table
from slotmill.streaming.feed import Feed
from slotmill.streaming.live import LiveIndexer
from slotmill.streaming.runner import Schedule

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = arguments.command(
        SparkSession.getActiveSession() or build_session(), arguments
    )
    if isinstance(result, DataFrame) and arguments.output:
        result.write.parquet(arguments.output)
    elif isinstance(result, DataFrame):
        result.show(arguments.show, truncate=False)
    elif result is not None:
        print(result)


def _init(spark: SparkSession, arguments: Arguments) -> None:
    """Create the store if it is absent."""
    if arguments.table:
        EventStore(spark, arguments.store, arguments.table).create()
    else:
        open_target(spark, arguments.store)


def _ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Land raw node responses as transaction documents."""
    landing = ResponseLanding.at(spark, arguments.documents, arguments.quarantine)
    landing.ingest(read_table(spark, arguments.responses, schemas.RPC_RESPONSES))
    return landing.outcomes().groupBy("status").count()


def _ingest_frames(spark: SparkSession, arguments: Arguments) -> None:
    """Land raw subscription frames as log notifications, as they arrive in a folder."""
    landing = FrameLanding.at(spark, arguments.notifications, arguments.quarantine)
    frames = Feed(spark, arguments.source, schemas.LOG_FRAMES, "frame_id")
    frames.start(
        landing.land_batch, Schedule(arguments.progress, arguments.interval)
    ).awaitTermination()


def _backfill(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Index landed transactions."""
    not_options = ("command", "output", "show", "summary")
    backfill = run_backfill(
        spark,
        **{
            name: value
            for name, value in vars(arguments).items()
            if name not in not_options
        },
    )
    return backfill.summary().orderBy("program_id") if arguments.summary else None


def _live(spark: SparkSession, arguments: Arguments) -> None:
    """Index log notifications as they arrive in a folder."""
    queue = KafkaTopics(arguments.kafka) if arguments.kafka else None
    queue = TopicFolder(spark, arguments.topics).create() if arguments.topics else queue
    indexer = LiveIndexer.configure(
        spark,
        idl_folder=arguments.idl_folder,
        prefixes=arguments.prefixes,
        store=arguments.store,
        notifications_per_insert=arguments.notifications_per_insert,
        counters=arguments.counters,
        publish=queue and queue.publish,
        listings=arguments.listings
        and read_table(spark, arguments.listings, schemas.SIGNATURE_LISTINGS),
        refuse_negatives=arguments.refuse_negatives,
    )
    schedule = Schedule(arguments.progress, arguments.interval)
    indexer.follow(spark, arguments.source, schedule).awaitTermination()


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run Spark SQL, in which the store is the table events."""
    EventStore(spark, arguments.store).read(parsed=True).createOrReplaceTempView(
        "events"
    )
    return spark.sql(arguments.query)


def _find(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Look events up without opening more of the store than is needed; by default the most recent ones."""
    store = EventStore(spark, arguments.store)
    if arguments.signatures:
        return store.by_signatures(arguments.signatures)
    if arguments.slots:
        return store.by_slot_range(*arguments.slots)
    if arguments.times:
        return store.by_time_range(*arguments.times)
    if arguments.containing:
        return where_contains(store.read(parsed=True), arguments.containing).drop(
            "data"
        )
    return store.most_recent(arguments.show)


def _expire(spark: SparkSession, arguments: Arguments) -> str:
    """Drop the days before one, remembering their ids, and list the folders that are no longer read."""
    store = EventStore(spark, arguments.store)
    store.expire(date.fromisoformat(arguments.before))
    return "\n".join(store.superseded_folders())


def _restore(spark: SparkSession, arguments: Arguments) -> str:
    """Restore the transactions that a dump of the queue has and the store lacks."""
    store = EventStore(spark, arguments.store)
    messages = read_table(spark, arguments.queue, schemas.TOPIC_MESSAGES)
    return f"Restored {restore_from_queue(store.create(), messages, arguments.quarantine)} events"


def _repair_slots(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Give live rows their real slot and block time."""
    listings = read_table(spark, arguments.listings, schemas.SIGNATURE_LISTINGS)
    return count_by(
        maintenance.repair_live_slots(EventStore(spark, arguments.store), listings),
        "program_id",
    )


def _redecode(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Decode the stored fallbacks again."""
    catalog = Catalog.load(read_idl_files(spark, arguments.idl_folder))
    return count_by(
        maintenance.redecode_fallbacks(EventStore(spark, arguments.store), catalog),
        "outcome",
    )


def _upgrade_impact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the past payloads that new IDL files would decode differently."""
    found = payloads(read_table(spark, arguments.documents, schemas.CHAIN_TRANSACTIONS))
    catalog = Catalog.load(read_idl_files(spark, arguments.idl_folder))
    return upgrades.upgrade_impact(
        found, catalog, read_idl_files(spark, arguments.candidates)
    )


def _reindex(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Bring backfilled history in line with the IDLs now in force."""
    backfill = Backfill(
        Catalog.load(
            read_idl_files(spark, arguments.idl_folder), arguments.prefixes
        ).valid(),
        read_table(spark, arguments.listings, schemas.SIGNATURE_LISTINGS),
        read_table(spark, arguments.documents, schemas.CHAIN_TRANSACTIONS),
        arguments.run_time,
    )
    return count_by(
        upgrades.reindex(EventStore(spark, arguments.store), backfill), "change"
    )


def _adopt(spark: SparkSession, arguments: Arguments) -> str:
    """Take over a Parquet dump of a store with the columns id, slot, signature, event_name, data and timestamp."""
    adopted = adoption.adopt(
        EventStore(spark, arguments.store).create(),
        spark.read.parquet(arguments.source),
        Catalog.load(
            read_idl_files(spark, arguments.idl_folder), arguments.prefixes
        ).valid(),
        read_table(spark, arguments.listings, schemas.SIGNATURE_LISTINGS),
    )
    return f"Adopted {adopted} events"


def _publish_unsent(spark: SparkSession, arguments: Arguments) -> str:
    """Send the stored events that a queue table lacks."""
    queue = QueueTable(spark, arguments.queue).create()
    events = EventStore(spark, arguments.store).read()
    return f"Published {publish_unsent(queue, events, arguments.quarantine, datetime.now(timezone.utc))} events"


def _rename_prefix(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Move events to another name prefix."""
    store = EventStore(spark, arguments.store)
    return count_by(
        maintenance.rename_prefix(store, arguments.old, arguments.new), "outcome"
    )


def _remove_doubles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Remove live rows that repeat a backfilled event."""
    return count_by(
        maintenance.remove_double_writes(EventStore(spark, arguments.store)),
        "event_name",
    )


def _compact(spark: SparkSession, arguments: Arguments) -> str:
    """Merge small files, and list the folders that are no longer read."""
    store = EventStore(spark, arguments.store)
    store.compact()
    return "\n".join(store.superseded_folders())


def _export(spark: SparkSession, arguments: Arguments) -> str:
    """Write the store as JSON documents."""
    exported = export_events(
        EventStore(spark, arguments.store).read(),
        arguments.documents,
        arguments.quarantine,
    )
    return f"Exported {exported} events"


def _import(spark: SparkSession, arguments: Arguments) -> str:
    """Load exported JSON documents into the store."""
    imported = (
        EventStore(spark, arguments.store)
        .create()
        .load(import_events(spark, arguments.documents))
    )
    return f"Imported {imported} events"


def _deliver(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy the store's events into a database."""
    return (
        Database(arguments.url)
        .create()
        .deliver(EventStore(spark, arguments.store).read())
    )


def _plan(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made plan over a folder of input tables."""
    return get_builtin_plans()[arguments.name](spark, arguments.folder)


def get_builtin_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of :mod:`slotmill.plans` by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{found.name}")
        for found in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *required: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(command=action)
        for option in required:
            options.add_argument(f"--{option}", required=True)
        options.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        options.add_argument(
            "--show", type=int, default=100, help="how many rows to show otherwise"
        )
        return options

    backfill = command(_backfill, "store", "idl-folder", "listings", "documents")
    live = command(_live, "store", "idl-folder", "source", "progress")
    reindex = command(_reindex, "store", "idl-folder", "listings", "documents")
    for naming in (
        backfill,
        live,
        reindex,
        command(_adopt, "store", "idl-folder", "listings", "source"),
    ):
        naming.add_argument(
            "--prefixes", default="", help="event-name prefixes: id:prefix,id:prefix"
        )
    for historical in (backfill, reindex):
        historical.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
        )
    for stream in (
        live,
        command(_ingest_frames, "source", "notifications", "quarantine", "progress"),
    ):
        stream.add_argument(
            "--interval",
            help='keep running, such as every "10 seconds"; else catch up and end',
        )
    for indexer in (backfill, live):
        indexer.add_argument(
            "--refuse-negatives",
            action="store_true",
            help="decode as older indexers did",
        )
    backfill.add_argument(
        "--accounts", help="account lookups, to skip ids that are not programs"
    )
    backfill.add_argument(
        "--quarantine", help="where to set aside what cannot be indexed"
    )
    backfill.add_argument(
        "--limit",
        type=int,
        help="take only this many of each program's newest signatures",
    )
    backfill.add_argument(
        "--single-program",
        action="store_true",
        help="handle each transaction for one program",
    )
    backfill.add_argument(
        "--stages", type=int, default=1, help="commit in this many ranges of slots"
    )
    backfill.add_argument(
        "--summary", action="store_true", help="end with a report per program"
    )
    live.add_argument(
        "--notifications-per-insert",
        type=int,
        help="store a backlog in batches of at most this size",
    )
    live.add_argument(
        "--counters", help="publish the counters here as JSON, after each batch"
    )
    live.add_argument(
        "--listings", help="signature listings to take slots and block times from"
    )
    queue = live.add_mutually_exclusive_group()
    queue.add_argument("--kafka", help="publish events to these brokers")
    queue.add_argument("--topics", help="publish events to topic folders here")
    lookup = command(_find, "store").add_mutually_exclusive_group()
    lookup.add_argument("--signatures", nargs="+")
    lookup.add_argument("--slots", nargs=2, type=int, metavar=("FIRST", "LAST"))
    lookup.add_argument(
        "--times", nargs=2, type=datetime.fromisoformat, metavar=("START", "END")
    )
    lookup.add_argument(
        "--containing", help="a JSON object that the payload must contain"
    )
    command(_init, "store").add_argument(
        "--table", help="enter the store in Spark's catalog under this name"
    )
    command(_expire, "store", "before")
    command(_restore, "store", "queue", "quarantine")
    command(_ingest, "responses", "documents", "quarantine")
    command(_sql, "store").add_argument("query")
    command(_repair_slots, "store", "listings")
    command(_redecode, "store", "idl-folder")
    command(_upgrade_impact, "idl-folder", "candidates", "documents")
    command(_publish_unsent, "store", "queue", "quarantine")
    command(_rename_prefix, "store", "old", "new")
    command(_remove_doubles, "store")
    command(_compact, "store")
    command(_export, "store", "documents", "quarantine")
    command(_import, "store", "documents")
    command(_deliver, "store", "url")
    command(_plan, "folder").add_argument(
        "name", choices=sorted(get_builtin_plans()), metavar="name", help="%(choices)s"
    )
    return parser

"""Ingest, query and analyse road-vehicle telemetry with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow import reporting
from kerbflow.maintenance.upkeep import EnrichedTableMaintainer
from kerbflow.operators.skew import NO_SALTING, Lanes
from kerbflow.operators.telemetry import DEFAULT_WATERMARK
from kerbflow.operators.wire import route_topics
from kerbflow.plans.index import jobs
from kerbflow.schemas import STREAMS
from kerbflow.session import build_session
from kerbflow.sources.catalog import describe_tables, query_lake
from kerbflow.sources.lake import lake_layout
from kerbflow.sources.tables import Tables
from kerbflow.sources.topics import (
    KafkaBroker,
    MessageFolder,
    Transport,
    start_publishing,
)
from kerbflow.sources.warehouse import ExternalTable
from kerbflow.streaming.control import DEFAULT_TRIGGER, supervise
from kerbflow.streaming.ingest import (
    ALL_DATASETS,
    IngestSettings,
    backfill,
    enriched_stream,
    record_stream,
    run_ingest,
    start_archive,
)
from kerbflow.streaming.live_jobs import STREAMING_JOBS
from kerbflow.streaming.monitoring import TopicHealth
from kerbflow.streaming.quarantine import start_validated_ingest
from kerbflow.streaming.runs import StreamRun
from kerbflow.streaming.status import latest_status

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    result = args.handle(
        build_session(f"kerbflow {args.command}", dict(args.conf)), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topics into five typed datasets and the enriched one."""
    run_ingest(
        spark,
        _build_settings(
            args, datasets=args.dataset or ALL_DATASETS, added_fields=dict(args.field)
        ),
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the same datasets from an archive of messages, as batch jobs."""
    backfill(
        spark,
        _build_settings(
            args, datasets=args.dataset or ALL_DATASETS, added_fields=dict(args.field)
        ),
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Stream valid messages into typed datasets and the rest into quarantine."""
    supervise(start_validated_ingest(spark, _build_settings(args)))


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Stream the topics into the stored tables that the ready-made jobs read."""
    supervise(start_archive(spark, _build_settings(args), Tables(spark, args.tables)))


def _live(spark: SparkSession, args: Arguments) -> None:
    """Run a stateful job on the topics: deduplication, windows, sessions, alerts or a tolerant join."""
    run = StreamRun(
        lake_layout(args.lake, args.job), args.trigger, args.watermark, lanes=args.lanes
    )
    start = partial(
        STREAMING_JOBS[args.job].start,
        partial(record_stream, spark, _build_settings(args)),
    )
    if args.drain:
        # Catching up may take many batches, and all but the first would be late if the input were closed already.
        run = replace(run, trigger=None)
        supervise([start(run)])
        run.close_input(spark)
    supervise([start(run)])


def _status(spark: SparkSession, args: Arguments) -> None:
    """Log the newest enriched record of every batch."""
    settings = _build_settings(args)
    checkpoint = lake_layout(settings.lake_root, "latest_status").checkpoint
    supervise(
        [
            latest_status(
                enriched_stream(spark, settings), checkpoint, trigger=settings.trigger
            )
        ]
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replay the five stored stream tables to their topics."""
    _build_transport(args).publish(
        route_topics(Tables(spark, args.tables).by_dataset(), dict(args.topic))
    )


def _relay(spark: SparkSession, args: Arguments) -> None:
    """Keep publishing the five stream tables to their topics as records are added to them."""
    streams = {
        stream.dataset: Tables(spark, args.tables).read_stream(stream)
        for stream in STREAMS
    }
    checkpoint = lake_layout(args.lake, "relay").checkpoint
    supervise(
        [
            start_publishing(
                streams,
                _build_transport(args),
                checkpoint,
                dict(args.topic),
                args.trigger,
            )
        ]
    )


def _health(spark: SparkSession, args: Arguments) -> None:
    """Record each topic's throughput and lag, with an alert when it falls silent or behind."""
    topics = list(map(_build_settings(args).topic, STREAMS))
    monitor = TopicHealth(
        StreamRun(lake_layout(args.lake, "topic_health"), args.trigger), topics
    )
    supervise([monitor.start(_build_transport(args).subscribe(spark, topics))])


def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Recover the enriched rows that the ingest dropped as late, compact by day, and load each row once."""
    EnrichedTableMaintainer(args.lake, args.database, args.match_devices).run(spark)


def _crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the lake's datasets in the catalog and list their columns."""
    return describe_tables(
        spark, args.database, reporting.register_all(spark, args.lake, args.database)
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement over the lake's datasets, crawling them first if the catalog has not."""
    if not spark.catalog.databaseExists(args.database):
        reporting.register_all(spark, args.lake, args.database)
    return query_lake(spark, args.statement, args.database)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load newly landed enriched files into the warehouse."""
    if args.jdbc:
        target = ExternalTable("jdbc", dict(args.jdbc))
        load_name = f"jdbc_{target.options.get('dbtable')}"
    else:
        target = reporting.warehouse_table(args.lake, args.database)
        load_name = reporting.WAREHOUSE_TABLE
    supervise(
        [
            reporting.start_export(
                spark, args.lake, args.database, target, load_name, args.trigger
            )
        ]
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Enrich new messages, load the warehouse and report by hour and weather."""
    return reporting.refresh_hourly_report(spark, _build_settings(args), args.database)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made job over a folder of stored tables."""
    job, parameters = jobs()[args.job], dict(args.set)
    for name, kind in job.__annotations__.items():
        if name in parameters and kind is datetime:
            time = datetime.fromisoformat(parameters[name])
            parameters[name] = time.replace(tzinfo=time.tzinfo or UTC)
    return job(spark, args.tables, **parameters)


def _build_transport(args: Arguments) -> Transport:
    return (
        KafkaBroker(args.broker, dict(args.kafka))
        if args.broker
        else MessageFolder(args.messages)
    )


def _build_settings(args: Arguments, **settings) -> IngestSettings:
    optional = ("trigger", "watermark", "match_devices", "lanes", "partition_by_day")
    given = {name: getattr(args, name) for name in optional if name in args}
    return IngestSettings(
        _build_transport(args), args.lake, dict(args.topic), **given, **settings
    )


def _build_parser() -> Parser:
    parser = Parser(prog="kerbflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handle: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        summary = inspect.getdoc(handle)
        added = commands.add_parser(
            handle.__name__.lstrip("_"),
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(handle=handle)
        for add_options in option_groups:
            add_options(added)
        _add_key_value_option(
            added, "--conf", "a Spark setting, such as spark.master=local[4]"
        )
        return added

    command(
        _ingest,
        _topic_options,
        _lake_option,
        _trigger_options,
        _join_options,
        _dataset_options,
    )
    command(_backfill, _topic_options, _lake_option, _join_options, _dataset_options)
    command(_validate, _topic_options, _lake_option, _trigger_options)
    command(_archive, _topic_options, _lake_option, _trigger_options, _tables_option)
    live = command(
        _live, _topic_options, _lake_option, _trigger_options, _state_options
    )
    live.add_argument(
        "job",
        choices=STREAMING_JOBS,
        metavar="DATASET",
        help=f"what to write: {', '.join(STREAMING_JOBS)}",
    )
    live.add_argument(
        "--drain",
        action="store_true",
        help="catch up, flush the state and end the job for good",
    )
    command(_status, _topic_options, _lake_option, _trigger_options, _join_options)
    command(_health, _topic_options, _lake_option, _trigger_options)
    command(_publish, _topic_options, _tables_option)
    command(_relay, _topic_options, _tables_option, _lake_option, _trigger_options)
    command(_crawl, _catalog_options, _output_options)
    command(_sql, _catalog_options, _output_options).add_argument("statement")
    load = command(_load, _catalog_options)
    load.add_argument(
        "--trigger", help="keep running, and look for new files at this interval"
    )
    _add_key_value_option(
        load, "--jdbc", "load over JDBC instead; needs url=... and dbtable=..."
    )
    command(_upkeep, _catalog_options, _device_option)
    command(_report, _topic_options, _catalog_options, _join_options, _output_options)
    run = command(_run, _tables_option, _output_options)
    run.add_argument("job", choices=jobs(), metavar="JOB", help="one of the jobs below")
    _add_key_value_option(
        run, "--set", "a date or text parameter of the job, such as split=2025-06-01"
    )
    run.epilog = "\n".join(
        f"{name:32}{inspect.getdoc(job)}" for name, job in jobs().items()
    )
    return parser


def _add_key_value_option(
    parser: Parser, flag: str, purpose: str, metavar: str = "KEY=VALUE"
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, equals, value = text.partition("=")
        if not equals:
            raise argparse.ArgumentTypeError(f"expected {metavar}")
        return key, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{purpose} (repeatable)",
    )


def _topic_options(parser: Parser) -> None:
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument(
        "--broker", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    transport.add_argument(
        "--messages", metavar="PATH", help="a Parquet message log, in place of a broker"
    )
    _add_key_value_option(parser, "--kafka", "an option for the Kafka connector")
    _add_key_value_option(
        parser, "--topic", "another topic name for a dataset", "DATASET=TOPIC"
    )


def _lake_option(parser: Parser) -> None:
    parser.add_argument(
        "--lake",
        required=True,
        metavar="ROOT",
        help="the folder that holds data and checkpoints",
    )


def _catalog_options(parser: Parser) -> None:
    _lake_option(parser)
    parser.add_argument(
        "--database",
        default="telemetry",
        help="catalog database (default: %(default)s)",
    )


def _trigger_options(parser: Parser) -> None:
    timing = parser.add_mutually_exclusive_group()
    timing.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help="interval between batches (default: %(default)s)",
    )
    timing.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def _state_options(parser: Parser) -> None:
    parser.add_argument(
        "--watermark",
        default=DEFAULT_WATERMARK,
        help="wait for stragglers (default: %(default)s)",
    )
    parser.add_argument(
        "--lanes",
        type=lambda text: Lanes(int(text)),
        default=NO_SALTING,
        help="split each join key over so many tasks",
    )


def _join_options(parser: Parser) -> None:
    _state_options(parser)
    _device_option(parser)


def _device_option(parser: Parser) -> None:
    parser.add_argument(
        "--any-device",
        dest="match_devices",
        action="store_false",
        help="join on event time alone",
    )


def _dataset_options(parser: Parser) -> None:
    parser.add_argument(
        "--dataset",
        action="append",
        choices=ALL_DATASETS,
        help="write only these (repeatable)",
    )
    parser.add_argument(
        "--partition-by-day",
        action="store_true",
        help="partition the datasets by event date",
    )
    _add_key_value_option(
        parser,
        "--field",
        "a further field of every topic, such as battery=int",
        "NAME=TYPE",
    )


def _tables_option(parser: Parser) -> None:
    parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the folder of stored tables"
    )


def _output_options(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="N",
        help="otherwise print its first N rows",
    )

"""Command-line interface with one subcommand per scheduled job and one for the built-in queries."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.jobs import (
    consumer,
    dashboard,
    database,
    nightly,
    parity,
    producer,
    reports,
)
from motorlake.operators.audits import count_table_rows
from motorlake.plans.fleet import Fleet
from motorlake.plans.risk import HIGH_ALARM_CLASS
from motorlake.queries import (
    audits,
    batch,
    claims,
    csv_files,
    driving,
    history,
    live,
    models,
    sensors,
)
from motorlake.session import build_session
from motorlake.sources.csv_files import read_csv, read_csv_lines
from motorlake.sources.database import CONNECTIONS, Database
from motorlake.sources.topics import FolderTopic, KafkaTopic, Topic
from motorlake.sources.warehouse import Warehouse

QUERY_MODULES = (
    batch,
    history,
    csv_files,
    live,
    audits,
    sensors,
    driving,
    claims,
    models,
)
KAFKA_SCHEME = "kafka://"
KAFKA_OPTIONS_VARIABLE = "MOTORLAKE_KAFKA_OPTIONS"
SOURCE_HELP = (
    "a Parquet path, csv:PATH, table:NAME in the catalog, or database:TABLE over JDBC"
)
TOPIC_HELP = f"a folder, or {KAFKA_SCHEME}SERVERS/TOPIC with connector options as JSON in {KAFKA_OPTIONS_VARIABLE}"
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("motorlake").setLevel(logging.INFO)
    spark = spark or build_session()
    warehouse = None
    if options.warehouse:
        warehouse = Warehouse(
            spark,
            options.namespace,
            options.warehouse,
            options.platform,
            options.format,
        )
    options.run(spark, warehouse, options).show(MAX_DISPLAY_ROWS, truncate=False)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _query(
    spark: SparkSession, warehouse: Warehouse | None, options: argparse.Namespace
) -> DataFrame:
    query = discover_queries()[options.name]
    accepts_warehouse = "warehouse" in inspect.signature(query).parameters
    result = (
        query(spark, options.data, warehouse)
        if accepts_warehouse
        else query(spark, options.data)
    )
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _nightly(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    if options.resume and options.as_of is None:
        raise SystemExit("--resume needs the --as-of of the night to resume")
    fleet_config = Fleet(options.devices, options.readings_per_pid)
    config = nightly.Night(
        options.as_of or datetime.now(UTC), options.seed, fleet_config
    )
    stages = (
        nightly.get_pending_stages(warehouse, config)
        if options.resume
        else options.stages
    )
    policies = _read_source(
        spark, options.policies, database.read_policies, options.connections
    )
    telemetry = _read_source(
        spark, options.telemetry, database.read_telemetry, options.connections
    )
    nightly.run_nightly(warehouse, config, policies, telemetry, stages)
    return nightly.warehouse_report(warehouse)


def _consume(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    messages = _read_message_stream(spark, options)
    risk = consumer.run_consumer(
        messages, warehouse, options.progress, options.replay, options.high_alarm_class
    )
    return risk.orderBy(F.desc("anomaly_rate"), "device_id")


def _dashboard(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return count_table_rows(
        dashboard.refresh_dashboard(
            _read_message_stream(spark, options), warehouse, options.progress
        )
    )


def _reports(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return reports.refresh_reports(warehouse).orderBy("risk_rank", "device_id")


def _compare(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    builds = (
        Warehouse(spark, *build.split("=", 1), table_format=options.format)
        for build in options.builds
    )
    return parity.compare_builds(*builds, warehouse, options.tables)


def _read_message_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    topic, limit = options.topic, options.batch_size
    limit_option = (
        "maxOffsetsPerTrigger"
        if isinstance(topic, KafkaTopic)
        else "maxBytesPerTrigger"
    )
    return (
        replace(topic, options={**topic.options, limit_option: str(limit)})
        if limit
        else topic
    ).stream(spark)


def _publish(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    if options.pilot:
        silver = warehouse.read(nightly.SILVER_READINGS)
        delivered = producer.publish_pilot_feed(
            silver, options.topic, warehouse, datetime.now(UTC), options.seed
        )
    else:
        delivered = producer.publish_readings(
            warehouse.read(options.table), options.topic, warehouse
        )
    return delivered.agg(F.count("*").alias("delivered"))


def _load_database(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    db_config = Database.from_environment(options.connections)
    paths = {"policy_csv": options.policies, "telemetry_csv": options.telemetry}
    lines = {source: read_csv_lines(spark, path) for source, path in paths.items()}
    return database.load_database(lines, db_config, warehouse)


def _read_source(
    spark: SparkSession,
    source: str | None,
    jdbc_reader: Callable[[SparkSession, Database, str], DataFrame],
    max_connections: int,
) -> DataFrame | None:
    if source is None:
        return None
    match source.split(":", 1):
        case "csv", path:
            return read_csv(spark, path)
        case "table", name:
            return spark.table(name)
        case "database", name:
            return jdbc_reader(spark, Database.from_environment(max_connections), name)
    return spark.read.parquet(source)


def _topic(address: str) -> Topic:
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, name = address.removeprefix(KAFKA_SCHEME).split("/")
    return KafkaTopic(
        servers, name, json.loads(os.environ.get(KAFKA_OPTIONS_VARIABLE, "{}"))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="motorlake", description="Spark jobs for motor insurance and telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _query,
            help="the folder of the stored tables",
        )
        subparser.add_argument(
            "--namespace", default="motorlake", help="their namespace in the catalog"
        )
        subparser.add_argument(
            "--platform", default="spark", help="what the run log calls this cluster"
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=("parquet", "orc"),
            help="of the stored tables",
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_cmd = add_command(
        "query", _query, "run a ready-made query on a folder of input tables"
    )
    query_cmd.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_cmd.add_argument("--data", required=True, help="the folder of input tables")
    query_cmd.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    nightly_cmd = add_command(
        "nightly",
        _nightly,
        "run the nightly batch from the raw tables to the star schema",
    )
    nightly_cmd.add_argument("--policies", help=SOURCE_HELP)
    nightly_cmd.add_argument("--telemetry", help=SOURCE_HELP)
    nightly_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the load, in UTC; now by default",
    )
    nightly_cmd.add_argument("--seed", type=int, default=nightly.Night.seed)
    nightly_cmd.add_argument(
        "--devices", type=int, default=Fleet.devices, help="of the synthetic fleet"
    )
    nightly_cmd.add_argument(
        "--readings-per-pid",
        type=int,
        default=Fleet.readings_per_pid,
        help="of each synthetic device",
    )
    stage_group = nightly_cmd.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stages", nargs="+", choices=nightly.STAGES, default=nightly.STAGES
    )
    stage_group.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that this night has finished",
    )

    consume_cmd = add_command(
        "consume", _consume, "land new messages and rebuild the anomaly and risk tables"
    )
    dashboard_cmd = add_command(
        "dashboard",
        _dashboard,
        "take new messages into the tables of the live dashboard",
    )
    for stream_cmd in (consume_cmd, dashboard_cmd):
        stream_cmd.add_argument("--topic", type=_topic, required=True, help=TOPIC_HELP)
        stream_cmd.add_argument(
            "--progress",
            help="where to record the progress; in the warehouse by default",
        )
        stream_cmd.add_argument(
            "--batch-size",
            type=int,
            help="of a micro-batch: Kafka messages, or bytes of a folder",
        )
    consume_cmd.add_argument(
        "--replay",
        metavar="NAME",
        help="read the topic from its start into a further landing table",
    )
    consume_cmd.add_argument("--high-alarm-class", type=int, default=HIGH_ALARM_CLASS)

    publish_cmd = add_command(
        "publish",
        _publish,
        "publish stored readings, or a synthetic pilot feed, as JSON messages",
    )
    publish_cmd.add_argument("--topic", type=_topic, required=True, help=TOPIC_HELP)
    publish_cmd.add_argument("--seed", type=int, default=nightly.Night.seed)
    source_group = publish_cmd.add_mutually_exclusive_group()
    source_group.add_argument(
        "--table",
        default=nightly.BRONZE_READINGS,
        help="a table of readings in the warehouse",
    )
    source_group.add_argument(
        "--pilot",
        action="store_true",
        help="ten devices that follow the silver readings",
    )

    load_cmd = add_command(
        "load-database",
        _load_database,
        "replace the source database's tables from CSV files",
    )
    load_cmd.add_argument("--policies", required=True, help="the policy CSV files")
    load_cmd.add_argument("--telemetry", required=True, help="the sensor CSV files")
    for jdbc_cmd in (nightly_cmd, load_cmd):
        jdbc_cmd.add_argument(
            "--connections",
            type=int,
            default=CONNECTIONS,
            help="to the database at a time",
        )

    add_command(
        "reports",
        _reports,
        "refresh the device reports and the scorecard from the stored silver readings",
    )

    compare_cmd = add_command(
        "compare",
        _compare,
        "compare two builds row by row, and store the differences in the warehouse",
    )
    compare_cmd.add_argument("builds", nargs=2, metavar="NAMESPACE=FOLDER")
    compare_cmd.add_argument("--tables", nargs="+", default=parity.CLEANED_TABLES)
    return parser

"""Run the warehouse's jobs. The exit status is 1 if data fails a check, and 0 otherwise."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.ingest.extract import Source, choose_cutoff
from tallyhouse.ingest.load import DatabaseStaging
from tallyhouse.ingest.validation import MissingColumnsError
from tallyhouse.maintenance.compaction import compact_log
from tallyhouse.maintenance.fact_refresh import refresh_fact
from tallyhouse.maintenance.repair import repair_drift
from tallyhouse.plans.backfill import backfill_new_records
from tallyhouse.plans.catalog import Catalog
from tallyhouse.plans.ingest import ingest
from tallyhouse.plans.monitor import monitor, require_sound
from tallyhouse.plans.nightly import refresh
from tallyhouse.plans.run import QualityError, Run, name_for
from tallyhouse.plans.transform import (
    LAYERS,
    all_tables,
    export_models,
    layer_counts,
    publish_verdicts,
    require_passed,
    transform_staging,
)
from tallyhouse.quality.anomalies import DEFAULT_MONITOR, RevenueMonitor
from tallyhouse.quality.suite import ASSERTIONS
from tallyhouse.queries import discover_queries
from tallyhouse.schemas import STAGING_SCHEMAS
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.launch import STREAMS
from tallyhouse.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.warehouse.staging import CURRENT_VERSION_RESOLVERS, build_clean_views

log = logging.getLogger(__name__)

# Parsers for --set values, keyed by the query parameter's type annotation.
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


def _get_database(spark: SparkSession, args: Namespace, role: str) -> Database | None:
    """Return the role's database, if any. Credentials use env vars to stay out of process lists."""
    if not (url := getattr(args, role)):
        return None
    env_vars = {key: f"TALLYHOUSE_{role}_{key}".upper() for key in ("user", "password")}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(spark, url, credentials, args.connections)


def _get_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return _get_database(spark, args, "source")
    return Dataset(spark, args.source)


def _get_staging(spark: SparkSession, args: Namespace) -> DatabaseStaging | None:
    return (
        DatabaseStaging(_get_database(spark, args, "staging")) if args.staging else None
    )


def _run(
    spark: SparkSession, args: Namespace, job_name: str
) -> AbstractContextManager[Run]:
    """Open the ``--run`` run if given; otherwise resume the job's unfinished run or start one."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        nullcontext(Run(warehouse, args.run))
        if args.run
        else Run.next_of(warehouse, job_name)
    )


def _get_job_name_and_cutoff(
    args: Namespace, command: str, *inputs: object
) -> tuple[str, date]:
    """Return the job name and cutoff date. Job names are scoped to the command and run date."""
    cutoff = choose_cutoff(args.full_load, args.since, args.run_date)
    prefix = f"{command}-{args.run_date or utc_now().date()}"
    return name_for(prefix, cutoff, args.source, args.staging, *inputs), cutoff


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Extract from the shop, validate and load staging."""
    job_name, cutoff = _get_job_name_and_cutoff(args, "ingest")
    with _run(spark, args, job_name) as run:
        print(
            *ingest(
                run, _get_source(spark, args), cutoff, staging=_get_staging(spark, args)
            ),
            sep="\n",
        )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Ingest, transform, assert and monitor."""
    calendar = Calendar(args.first_day, args.last_day)
    staging = _get_staging(spark, args)
    target = _get_database(spark, args, "target")
    job_name, cutoff = _get_job_name_and_cutoff(args, "night", calendar, args.target)
    with _run(spark, args, job_name) as run:
        refresh(
            run, _get_source(spark, args), cutoff, utc_now(), calendar, staging, target
        )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill staging with historical CSV records that have not been loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    job_name = name_for("backfill", args.staging)
    loads = backfill_new_records(
        warehouse, job_name, args.input, utc_now(), _get_staging(spark, args)
    )
    print(*loads, sep="\n")


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the views, the star schema and the reports, and run the assertions."""
    warehouse = Warehouse(spark, args.warehouse)
    layers = args.layer or LAYERS
    staging_versions = [warehouse.staging(table).version() for table in STAGING_SCHEMAS]
    calendar = Calendar(args.first_day, args.last_day)
    staging = _get_staging(spark, args)
    target = _get_database(spark, args, "target")
    job_name = name_for(
        "transform", staging_versions, layers, calendar, args.staging, args.target
    )
    with _run(spark, args, job_name) as run:
        transform_staging(run, staging, layers, calendar, target)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the models in a Spark catalog, or copy marts and reports to a --target database."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.target:
        export_models(warehouse, _get_database(spark, args, "target"))
    else:
        Catalog(args.catalog, args.view_schema, args.table_schema).publish(warehouse)


def _assert(spark: SparkSession, args: Namespace) -> None:
    """Run all assertions on the published models and show the results."""
    warehouse = Warehouse(spark, args.warehouse)
    results_df = publish_verdicts(warehouse, build_clean_views(warehouse.staged()))
    results_df.orderBy("model", "column_name").show(len(ASSERTIONS), truncate=False)
    require_passed(results_df)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Check the star schema for empty tables, null keys and revenue anomalies."""
    revenue_monitor = RevenueMonitor(args.lookback_days, args.threshold)
    findings = monitor(Warehouse(spark, args.warehouse), args.as_of, revenue_monitor)
    print(*findings, sep="\n")
    require_sound(findings)


def _counts(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of every staging table and model."""
    layer_counts(Warehouse(spark, args.warehouse)).show(truncate=False)


def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the fact table from new loads."""
    refresh_fact(Warehouse(spark, args.warehouse)).groupBy("change_type").count().show()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Apply deletes and updates missed by extracts to the log and fact tables."""
    with _run(spark, args, name_for(f"repair-{utc_now().date()}", args.source)) as run:
        repairs, _ = repair_drift(run, _get_source(spark, args), utc_now())
    print(*repairs, sep="\n")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Drop old, superseded row versions from the order and item logs."""
    for table, resolver in CURRENT_VERSION_RESOLVERS.items():
        row_count = compact_log(
            Warehouse(spark, args.warehouse).staging(table), resolver, args.horizon
        )
        print(f"{table}: {row_count} rows left")


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that tables no longer use, for a retention job to remove."""
    for name in args.table:
        print(
            *Warehouse(spark, args.warehouse).table(name).superseded_folders(), sep="\n"
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in the --inbox folder."""
    job = StreamJob(Warehouse(spark, args.warehouse), args.stream, args.every)
    STREAMS[args.stream](job, args.inbox).awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the staging tables and models."""
    for name, df in all_tables(Warehouse(spark, args.warehouse)).items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a dataset folder."""
    query = discover_queries()[args.query]
    param_parsers = {
        name: _PARSERS[parameter.annotation]
        for name, parameter in signature(query).parameters.items()
        if parameter.annotation in _PARSERS
    }
    try:
        overrides = {
            name: param_parsers[name](text)
            for name, text in (s.split("=", 1) for s in args.set)
        }
    except (KeyError, ValueError) as error:
        supported_params = ", ".join(param_parsers) or "nothing"
        raise SystemExit(
            f"Bad --set ({error}); {args.query} takes {supported_params}"
        ) from error
    _write_or_show(query(spark, args.data, **overrides), args)


def _parser() -> ArgumentParser:
    date_option = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "--warehouse": {"required": True, "help": "the warehouse's folder"},
        "--run": {"help": "a name under which no finished stage is ever done again"},
        "--source": {"required": True, "help": "a JDBC URL or a dataset folder"},
        "--full-load": {"action": "store_true", "help": "extract all orders"},
        "--since": date_option | {"help": "the cut-off; by default the run date"},
        "--run-date": date_option
        | {"help": "the day that the run is for; by default yesterday"},
        "--staging": {"help": "a JDBC URL to stage in, instead of the warehouse"},
        "--target": {"help": "a JDBC URL to copy marts and reports to"},
        "--connections": {
            "type": int,
            "default": Database.connections,
            "help": "per table",
        },
        "--catalog": {"default": Catalog.name},
        "--view-schema": {"default": Catalog.view_schema},
        "--table-schema": {"default": Catalog.table_schema},
        "--input": {
            "required": True,
            "help": "holds users.csv, orders.csv and order_items.csv",
        },
        "--layer": {"action": "append", "choices": LAYERS, "help": "by default all"},
        "--first-day": date_option
        | {"default": DEFAULT_CALENDAR.first, "help": "of the calendar"},
        "--last-day": date_option
        | {"default": DEFAULT_CALENDAR.last, "help": "of the calendar"},
        "--as-of": date_option
        | {"default": utc_now().date(), "help": "by default today"},
        "--lookback-days": {"type": int, "default": DEFAULT_MONITOR.lookback_days},
        "--threshold": {"type": float, "default": DEFAULT_MONITOR.threshold},
        "--horizon": date_option
        | {"required": True, "help": "versions loaded from here on stay"},
        "--inbox": {"required": True, "help": "the folder to watch"},
        "--every": {"help": 'keep running at an interval such as "1 minute"'},
        "--data": {"required": True, "help": "a dataset folder"},
        "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
        "--output": {
            "help": "a new Parquet folder; without it the first rows are shown"
        },
        "table": {"nargs": "+"},
        "stream": {"choices": STREAMS},
        "statement": {},
        "query": {
            "choices": discover_queries(),
            "metavar": "QUERY",
            "help": "one of %(choices)s",
        },
    }
    staging_options = "--warehouse --staging --connections"
    extract_options = "--source --full-load --since --run-date"
    transform_options = "--first-day --last-day --target"
    catalog_options = "--catalog --view-schema --table-schema"
    commands = {
        "nightly": (
            _nightly,
            f"{staging_options} --run {extract_options} {transform_options}",
        ),
        "ingest": (_ingest, f"{staging_options} --run {extract_options}"),
        "backfill": (_backfill, f"{staging_options} --input"),
        "transform": (
            _transform,
            f"{staging_options} --run --layer {transform_options}",
        ),
        "publish": (_publish, f"--warehouse {catalog_options} --target --connections"),
        "assert": (_assert, "--warehouse"),
        "monitor": (_monitor, "--warehouse --as-of --lookback-days --threshold"),
        "counts": (_counts, "--warehouse"),
        "refresh-fact": (_refresh_fact, "--warehouse"),
        "repair": (_repair, "--warehouse --run --source --connections"),
        "compact": (_compact, "--warehouse --horizon"),
        "superseded": (_superseded, "table --warehouse"),
        "stream": (_stream, "stream --warehouse --inbox --every"),
        "sql": (_sql, "statement --warehouse --output"),
        "query": (_query, "query --data --set --output"),
    }
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(handler=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (MissingColumnsError, QualityError) as error:
        log.error("%s", error)
        return 1
    return 0

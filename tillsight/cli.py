"""Customer and order analytics on Spark, from raw file ingestion to KPIs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_number

from tillsight.functions.times import utc_now
from tillsight.kpis.analysis import Analysis
from tillsight.operators.periods import Lookback
from tillsight.plans import (
    file_report,
    loads,
    retention,
    snapshots,
    store_report,
    transfer,
)
from tillsight.plans.intake import Intake
from tillsight.plans.tabulate import build_raw_tables
from tillsight.queries import catalog
from tillsight.runtime.session import build_session
from tillsight.runtime.workspace import staging
from tillsight.sources.database import Database
from tillsight.sources.deliveries import read_deliveries, stream_deliveries
from tillsight.sources.exports import require_empty_folder
from tillsight.sources.store import Store
from tillsight.sources.tables import UnreadableInputError, validate_folder
from tillsight.sources.versioned import find_unreferenced_folders
from tillsight.streaming.daily_drops import DailyDropLoader

_OPTIONS = {
    "--customers": {
        "required": True,
        "help": "customer CSV file, folder or pattern, or a .parquet table of files",
    },
    "--orders": {
        "required": True,
        "help": "order XML file, folder or pattern, or a .parquet table of files",
    },
    "--store": {"required": True, "help": "folder of the store"},
    "--output": {"required": True, "help": "new or empty folder for the exports"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time to count from, in UTC unless it says (default: now)",
    },
    "--days": {
        "type": int,
        "default": 30,
        "help": "days that count for the top spenders (default: 30)",
    },
    "--top-n": {
        "type": int,
        "default": 10,
        "help": "number of top customers (default: 10)",
    },
    "--limit": {
        "type": int,
        "default": 10,
        "help": "number of top spenders (default: 10)",
    },
    "--days-to-keep": {
        "type": int,
        "default": 365,
        "help": "age from which orders are removed (default: 365)",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "replace the store's contents instead of merging into them",
    },
    "--every": {
        "help": 'keep watching at this interval, like "1 hour" (default: catch up and stop)'
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of each kind to take in at once (default: all)",
    },
    "--prefix": {
        "default": "",
        "help": "what the database's table names start with (default: nothing)",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "statement": {"help": "a query in Spark's SQL"},
}

# Optional parameters for named queries. Omitted parameters fall back to the query's defaults.
_QUERY_PARAMETERS = {
    "--output": {
        "help": "folder for what the query itself writes: exports, a store, a stream's tables"
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "time to count from"},
    "--days": {"type": int, "help": "length of the period"},
    "--count": {
        "type": int,
        "help": "length of a top list, or number of clusters or forecast months",
    },
    "--mobile": {"help": "mobile to look up"},
    "--first": {"help": "first region to compare"},
    "--second": {"help": "second region to compare"},
    "--min-orders": {
        "type": int,
        "help": "orders that two products must share, or that make a burst",
    },
    "--window-hours": {"type": int, "help": "hours within which orders make a burst"},
    "--threshold": {
        "type": float,
        "help": "standard deviations beyond which a day is an anomaly",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most Parquet files that a stream takes in at once",
    },
    "--batch-size": {"type": int, "help": "records per batch"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, 1 if a KPI failed, or 2 for invalid input."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:<29}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.local_cores)
    try:
        with staging(spark):
            return options.run(spark, options) or 0
    except (UnreadableInputError, FileExistsError, ValueError) as error:
        print(f"tillsight: {error}", file=sys.stderr)
        return 2


def _report_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the four KPIs directly from input files and export them."""
    lookback = Lookback(options.as_of, options.days)
    require_empty_folder(spark, options.output)
    intake = _build_intake(spark, options).require_records()
    _show_kpis(file_report.report_kpis(intake, options.output, lookback, options.top_n))


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean input files and export them as CSV with a data quality summary."""
    require_empty_folder(spark, options.output)
    enriched_df = file_report.export_cleaned(
        _build_intake(spark, options).require_records(), options.output, options.as_of
    )
    _show_summary(
        enriched_df.groupBy("region").agg(count("*").alias("exported_orders"))
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge input files into a store, or initialize the store from them."""
    store = Store(spark, options.store)
    intake = _build_intake(spark, options)
    if options.full_refresh:
        intake.require_records()
    _show_summary(
        loads.load(store, intake, options.as_of, incremental=not options.full_refresh)
    )
    _show_summary(loads.table_stats(store))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest each new file from the customer and order landing folders into a store exactly once."""
    streams = [
        stream_deliveries(spark, path, options.files_per_batch)
        for path in (options.customers, options.orders)
    ]
    store = Store(spark, options.store)
    job = DailyDropLoader(*streams, store)
    job.start(options.every).awaitTermination()
    _show_summary(
        job.refusals().groupBy("source", "errors").agg(count("*").alias("refused"))
    )
    _show_summary(loads.table_stats(store))


def _report_store(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compute the four KPIs from a store and export them."""
    store = _open_populated_store(spark, options)
    lookback = Lookback(options.as_of, options.days)
    analysis = Analysis(
        store.customers.read(), store.orders.read(), lookback, options.limit
    )
    report = store_report.report_store(analysis, options.output)
    _show_kpis(report.entries)
    return 1 if report.errors else 0


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a dated snapshot of the four KPIs to a store."""
    lookback = Lookback(options.as_of, options.days)
    _show_summary(
        snapshots.take_snapshot(
            _open_populated_store(spark, options), lookback, options.limit
        ).drop("result_json")
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Purge old orders from a store. Data files remain until you delete the folders listed by 'unused'."""
    store = Store(spark, options.store)
    monthly_stats_df = retention.purge_orders(
        store, Lookback(options.as_of, options.days_to_keep)
    )
    _show_summary(
        monthly_stats_df.agg(
            *[F.sum(name).alias(name) for name in ("deleted_orders", "kept_orders")]
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a store to remove superseded rows and speed up reads."""
    store = _open_populated_store(spark, options)
    store.customers.compact()
    store.orders.compact()


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a store's unreferenced folders. They are safe to delete while no job is running on the store."""
    for folder in find_unreferenced_folders(spark, options.store):
        print(folder)


def _export_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a store's customers and orders to new tables in the database configured in the environment."""
    database = _get_database()
    store = _open_populated_store(spark, options)
    _show_summary(
        transfer.export_tables(
            database, store.customers.read(), store.orders.read(), options.prefix
        )
    )


def _import_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a store's customers and orders from the database configured in the environment."""
    store = Store(spark, options.store)
    transfer.import_tables(_get_database(), store, options.prefix)
    _show_summary(loads.table_stats(store))


def _tabulate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert input files to a folder of Parquet tables for the named queries."""
    build_raw_tables(*_read_input_files(spark, options), options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over a store's customers, orders, kpi_summary, kpi_entries and rejections."""
    _open_populated_store(spark, options).create_views()
    _save_or_show(spark, lambda: spark.sql(options.statement), options.save)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables, or over a store."""
    query = catalog()[options.name]
    parameters = inspect.signature(query).parameters
    option_names = [
        flag.removeprefix("--").replace("-", "_") for flag in _QUERY_PARAMETERS
    ]
    kwargs = {
        name: getattr(options, name)
        for name in option_names
        if getattr(options, name) is not None
    }
    if "period" in parameters:
        default_period = parameters["period"].default
        kwargs["period"] = Lookback(
            kwargs.pop("as_of", default_period.as_of),
            kwargs.pop("days", default_period.days),
        )
    if unsupported_args := sorted(kwargs.keys() - parameters.keys()):
        raise ValueError(
            f"The query {options.name} does not take --{unsupported_args[0].replace('_', '-')}."
        )
    validate_folder(spark, options.data)
    _save_or_show(spark, lambda: query(spark, options.data, **kwargs), options.save)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    command_specs = {
        "report-files": (
            _report_files,
            "--customers --orders --output --as-of --days --top-n",
        ),
        "clean": (_clean, "--customers --orders --output --as-of"),
        "load": (_load, "--customers --orders --store --as-of --full-refresh"),
        "watch": (_watch, "--customers --orders --store --every --files-per-batch"),
        "report-store": (_report_store, "--store --output --as-of --days --limit"),
        "snapshot": (_snapshot, "--store --as-of --days --limit"),
        "purge": (_purge, "--store --as-of --days-to-keep"),
        "compact": (_compact, "--store"),
        "unused": (_unused, "--store"),
        "export-database": (_export_database, "--store --prefix"),
        "import-database": (_import_database, "--store --prefix"),
        "tabulate": (_tabulate, "--customers --orders --output"),
        "sql": (_sql, "statement --store --save"),
    }
    for name, (handler, flags) in command_specs.items():
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in flags.split():
            command_parser.add_argument(flag, **_OPTIONS[flag])
        command_parser.set_defaults(run=handler, as_of=utc_now())

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.add_argument(
        "name",
        choices=catalog(),
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the tables, or of a store"
    )
    for flag, arg_spec in {"--save": _OPTIONS["--save"], **_QUERY_PARAMETERS}.items():
        query_parser.add_argument(flag, **arg_spec)
    query_parser.set_defaults(run=_query)
    return parser


def _read_input_files(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_deliveries(spark, options.customers), read_deliveries(
        spark, options.orders
    )


def _build_intake(spark: SparkSession, options: argparse.Namespace) -> Intake:
    intake = Intake.from_files(*_read_input_files(spark, options)).staged()
    _show_summary(intake.tally())
    return intake


def _open_populated_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.store).require("customers", "orders")


def _get_database() -> Database:
    if database := Database.from_environment():
        return database
    raise ValueError("Set DB_URL or DB_DATABASE to say which database to use.")


def _save_or_show(
    spark: SparkSession, compute_result: Callable[[], DataFrame], path: str | None
) -> None:
    """Write the result to ``path`` if given, otherwise show a preview. The path is validated before computing."""
    if path:
        require_empty_folder(spark, path)
        compute_result().write.mode("append").parquet(path)
    else:
        compute_result().show(truncate=60)


def _show_kpis(entries_df: DataFrame) -> None:
    agg_exprs = (
        count("*").alias("entries"),
        F.sum("order_count").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    _show_summary(entries_df.groupBy("kpi").agg(*agg_exprs))


def _show_summary(summary_df: DataFrame) -> None:
    formatted_cols = {
        name: format_number(name, 2)
        for name, dtype in summary_df.dtypes
        if dtype == "double"
    }
    summary_df.withColumns(formatted_cols).orderBy(summary_df.columns[0]).show(
        truncate=False
    )

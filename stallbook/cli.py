"""Load the order warehouse, refresh the customer mart, and run reports on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import (
    bundles,
    estimates,
    favourites,
    loyalty,
    network,
    operations,
    pricing,
)
from stallbook.catalog import create_views, get_published_tables
from stallbook.identity import clusters, crosswalk, matching
from stallbook.learning import (
    completion,
    outlook,
    product_types,
    recommendations,
    segments,
)
from stallbook.marts import customer, delta
from stallbook.marts.refresh import (
    CraftsmanMart,
    CustomerMart,
    Mart,
    build_craftsman_mart,
)
from stallbook.operators.merge import ACTIONS
from stallbook.plans import load_trials, mart_trials
from stallbook.plans.nightly import run_nightly
from stallbook.quality import extracts, profile, stored
from stallbook.session import build_session
from stallbook.sources import staging, systems
from stallbook.streaming import intake, loading, replays, totals
from stallbook.streaming.feeds import Feeds, await_all
from stallbook.warehouse import history, star
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.repair import deduplicate_dimensions

Report = Callable[..., DataFrame]

# Modules whose reports the CLI exposes, grouped by subject.
_REPORT_MODULES = {
    "sources": (systems, staging),
    "marts": (star, history, customer, delta),
    "quality": (profile, extracts, stored),
    "identity": (crosswalk, clusters, matching),
    "analytics": (
        favourites,
        loyalty,
        operations,
        pricing,
        network,
        bundles,
        estimates,
    ),
    "models": (segments, outlook, completion, product_types, recommendations),
    "trial runs": (load_trials, mart_trials, replays),
}

_MARTS = {"customer": CustomerMart, "craftsman": CraftsmanMart}

# Parsers for report parameters, keyed by type. Parameters of other types keep their defaults.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


def discover_reports() -> dict[str, Report]:
    """Find the public functions that take a session and a data folder and return a DataFrame, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in chain(*_REPORT_MODULES.values())
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_report(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary as one line of JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    print(json.dumps(options.run(build_session(), options), default=str))


def _nightly(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Load the extracts into the warehouse, then refresh the customer mart."""
    return run_nightly(
        spark,
        options.input,
        options.output,
        options.run_time,
        seed_dir=options.seed,
        only_changed=options.only_changed,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Load the extracts of all or selected source systems into the warehouse."""
    selected_systems = [
        system for system in systems.SYSTEMS if system.name in options.systems
    ]
    load = Load(
        Warehouse(spark, options.output, options.seed),
        options.run_time,
        only_changed=options.only_changed,
    )
    return load.run(options.input, selected_systems).counts()


def _repair(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Deduplicate the dimensions, remap the orders' foreign keys, and rebuild any existing marts."""
    warehouse = Warehouse(spark, options.output, options.seed)
    merges = deduplicate_dimensions(warehouse)
    for mart_cls in _MARTS.values():
        if (mart := mart_cls(spark, options.output)).table.version:
            merges[mart.spec] = mart.rebuild(warehouse.star())
    return {spec.name: merge.counts() for spec, merge in merges.items()}


def _get_mart(spark: SparkSession, options: argparse.Namespace) -> Mart:
    return _MARTS[options.mart](spark, options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Refresh the mart for customers or craftsmen with orders changed since the logged watermark."""
    return (
        _get_mart(spark, options).refresh(star.Star.read(spark, options.input)).counts()
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Rebuild the whole mart or a range of its periods, preserving ids and the watermark."""
    mart = _get_mart(spark, options)
    warehouse = star.Star.read(spark, options.input)
    return (
        mart.rebuild_periods(warehouse, *options.periods)
        if options.periods
        else mart.rebuild(warehouse)
    ).counts()


def _check(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Count the rows that a rebuild would insert, update and delete, without modifying the mart."""
    drift = _get_mart(spark, options).drift(star.Star.read(spark, options.input))
    return dict.fromkeys(ACTIONS, 0) | dict(drift.groupBy("action").count().collect())


def _reset(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Recreate the mart and its load log as empty tables, so that the next refresh is a full rebuild."""
    mart = _get_mart(spark, options)
    mart.reset()
    return {"mark": mart.mark()}


def _craftsman_mart(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Build the craftsman mart from the whole warehouse. Subsequent nightly runs on its folder refresh it."""
    return {"rows": build_craftsman_mart(spark, options.input, options.output).count()}


def _folders(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """List each table's current folders, and the superseded ones eligible for retention cleanup."""
    return {
        name: {
            "current": table.folders(),
            "patches": table.patches,
            "superseded": table.superseded(),
        }
        for name, table in get_published_tables(spark, options.output).items()
    }


def _compact(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Compact each table's patches into its base files, so that any Parquet reader can use its current folders."""
    patched_tables = {
        name: table
        for name, table in get_published_tables(spark, options.output).items()
        if table.patches
    }
    for table in patched_tables.values():
        table.compact()
    return {"compacted": list(patched_tables)}


def _sql(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Run a Spark SQL query on the published tables and write the result as Parquet to a new folder."""
    create_views(spark, options.input)
    return _write_result(spark.sql(options.query), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Run a streaming job on files arriving in the input folder."""
    config = Feeds(
        spark,
        options.input,
        options.output,
        options.files_per_batch,
        options.interval,
        options.partitions,
    )
    queries = options.job(config, *(getattr(options, name) for name in options.folders))
    await_all(queries)
    return {"batches": max(config.batches.values(), default=0)}


def _report(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    """Write the output of a report, model or trial run as Parquet to a new folder."""
    report_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_report_parameters(options.report)
    }
    return _write_result(
        options.report(spark, options.input, **report_kwargs), options.output
    )


def _write_result(result: DataFrame, folder: str) -> dict[str, Any]:
    result.write.parquet(folder)
    return {"rows": result.sparkSession.read.parquet(folder).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    seed_help = (
        "folder with plain Parquet copies of an existing warehouse to start from"
    )

    nightly = _add_command(
        subparsers,
        "nightly",
        _nightly,
        input="the extracts",
        output="the warehouse and the mart",
    )
    load = _add_command(
        subparsers, "load", _load, input="the extracts", output="the warehouse"
    )
    for load_command in (nightly, load):
        load_command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            required=True,
            help="load time of written rows",
        )
        load_command.add_argument("--seed", help=seed_help)
        load_command.add_argument(
            "--stamp-all",
            dest="only_changed",
            action="store_false",
            help="stamp unchanged rows too",
        )
    system_names = [system.name for system in systems.SYSTEMS]
    load.add_argument(
        "--systems", nargs="+", choices=system_names, default=system_names
    )
    _add_command(
        subparsers, "repair", _repair, output="the warehouse and the mart"
    ).add_argument("--seed", help=seed_help)

    refresh = _add_command(
        subparsers, "refresh-mart", _refresh, input="the warehouse", output="the mart"
    )
    rebuild = _add_command(
        subparsers, "rebuild-mart", _rebuild, input="the warehouse", output="the mart"
    )
    rebuild.add_argument(
        "--periods",
        nargs=2,
        type=_period,
        metavar=("FIRST", "LAST"),
        help="yyyy-MM, inclusive",
    )
    check = _add_command(
        subparsers, "check-mart", _check, input="the warehouse", output="the mart"
    )
    reset = _add_command(subparsers, "reset-mart", _reset, output="the mart")
    for command in (refresh, rebuild, check, reset):
        command.add_argument(
            "--mart", choices=_MARTS, default="customer", help="default: %(default)s"
        )
    _add_command(
        subparsers,
        "craftsman-mart",
        _craftsman_mart,
        input="the warehouse",
        output="the mart",
    )

    _add_command(subparsers, "folders", _folders, output="the tables")
    _add_command(subparsers, "compact", _compact, output="the tables")
    _add_command(
        subparsers, "sql", _sql, input="the tables", output="the result"
    ).add_argument("query")

    stream_subparsers = subparsers.add_parser(
        "stream", help=_get_help_summary(_stream)
    ).add_subparsers(required=True, metavar="JOB")
    _add_stream_command(stream_subparsers, "intake", intake.land_wide_orders)
    _add_stream_command(stream_subparsers, "assembly", intake.assemble_two_table_orders)
    _add_stream_command(stream_subparsers, "loyalty", totals.keep_loyalty_totals)
    _add_stream_command(stream_subparsers, "volume", totals.monitor_load_volume)
    stream_load = _add_stream_command(
        stream_subparsers, "load", loading.load_external_orders, "customers", "seed"
    )
    stream_load.add_argument(
        "--customers",
        required=True,
        help="folder of the external site's customer table",
    )
    stream_load.add_argument("--seed", help=seed_help)
    stream_mart = _add_stream_command(
        stream_subparsers, "mart", loading.refresh_mart_from_facts, "dimensions"
    )
    stream_mart.add_argument(
        "--dimensions", required=True, help="folder of the three dimensions"
    )

    report_subparsers = subparsers.add_parser(
        "report", help=_get_help_summary(_report)
    ).add_subparsers(required=True, metavar="REPORT")
    for name, function in discover_reports().items():
        report = _add_command(
            report_subparsers,
            name,
            _report,
            function,
            input="the extracts or the warehouse",
            output="the result",
        )
        report.set_defaults(report=function)
        for parameter in _get_report_parameters(function):
            flag = f"--{parameter.name.replace('_', '-')}"
            parse_value = _ARGUMENT_PARSERS[parameter.annotation]
            report.add_argument(
                flag,
                type=parse_value,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _add_command(
    subparsers: Any,
    name: str,
    handler: Callable,
    doc_source: Callable | None = None,
    **folders: str,
) -> argparse.ArgumentParser:
    doc_source = doc_source or handler
    command = subparsers.add_parser(
        name, help=_get_help_summary(doc_source), description=inspect.getdoc(doc_source)
    )
    command.set_defaults(run=handler)
    for flag, description in folders.items():
        command.add_argument(
            f"--{flag}", required=True, help=f"folder of {description}"
        )
    return command


def _add_stream_command(
    subparsers: Any, name: str, job: Callable, *folders: str
) -> argparse.ArgumentParser:
    command = _add_command(
        subparsers,
        name,
        _stream,
        job,
        input="the feeds, one folder per table",
        output="the job's tables",
    )
    command.set_defaults(job=job, folders=folders)
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a table that one batch takes",
    )
    command.add_argument(
        "--partitions",
        type=int,
        help="tasks that share the job's state; fixed at its first start",
    )
    command.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    return command


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required_params == ["spark", "data_dir"] and signature.return_annotation in (
        DataFrame,
        "DataFrame",
    )


def _get_report_parameters(report: Report) -> list[inspect.Parameter]:
    _, _, *optional_params = inspect.signature(report).parameters.values()
    return [
        parameter
        for parameter in optional_params
        if parameter.annotation in _ARGUMENT_PARSERS
    ]


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _period(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"

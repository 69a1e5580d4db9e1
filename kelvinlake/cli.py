"""Command-line interface for built-in jobs, the streaming pipeline and table maintenance."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kelvinlake.jobs import JOBS
from kelvinlake.maintenance.dimensions import refresh_dimensions
from kelvinlake.maintenance.inventory import list_data_files
from kelvinlake.maintenance.rebuild import rebuild
from kelvinlake.maintenance.repair import replay_errors
from kelvinlake.maintenance.retention import purge
from kelvinlake.session import session_builder
from kelvinlake.sources.bus import BusSource, StartPosition
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.compaction import TARGET_FILE_BYTES, compact
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import LAYERS, Workspace
from kelvinlake.streaming.flow import LiveConfig, run_flow

Command = Callable[[Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, and show or write the resulting DataFrame, if any."""
    options = _build_parser().parse_args(argv)
    result_df = options.command(options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _jobs(_options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:30} {_get_docstring_summary(job)}")


def _run(options: Namespace) -> DataFrame:
    """Run a built-in job on a folder of input tables."""
    return JOBS[options.job](_get_spark_session(), options.tables)


def _flow(options: Namespace) -> DataFrame:
    """Stream bus messages through bronze, silver and gold, resuming from the last checkpoint."""
    spark = _get_spark_session()
    registry = Registry.load(spark, options.tables)
    live_config = LiveConfig(options.every, options.duration) if options.every else None
    return run_flow(
        spark,
        _create_bus_source(options),
        registry,
        options.folder,
        options.database,
        options.start,
        live_config,
    )


def _refresh(options: Namespace) -> None:
    """Refresh the dimension tables from the current registry; applies to subsequent readings."""
    refresh_dimensions(
        _create_workspace(options), Registry.load(_get_spark_session(), options.tables)
    )


def _rebuild(options: Namespace) -> None:
    """Rebuild every layer from the bus messages using the current registry."""
    workspace = _create_workspace(options)
    spark = _get_spark_session()
    rebuild(
        workspace,
        _create_bus_source(options).read(spark),
        Registry.load(spark, options.tables),
    )
    _print_retired_folders(*workspace.layers.values())


def _replay_errors(options: Namespace) -> DataFrame:
    """Move repairable messages from the error queue to bronze."""
    return replay_errors(_create_workspace(options))


def _files(options: Namespace) -> DataFrame:
    """List a layer's data files with their sizes and row counts."""
    return list_data_files(_create_workspace(options).layers[options.layer])


def _compact(options: Namespace) -> None:
    """Compact a layer's small files, and print the folder containing the retired files."""
    layer = _create_workspace(options).layers[options.layer]
    compact(layer, options.target_bytes)
    _print_retired_folders(layer)


def _purge(options: Namespace) -> None:
    """Purge a layer's rows before a cutoff, and print the folder containing the retired files."""
    layer = _create_workspace(options).layers[options.layer]
    purge(layer, options.before, LAYERS[options.layer][1])
    _print_retired_folders(layer)


def _end(options: Namespace) -> None:
    """Drop a workspace from the catalog, and print the folders that still need to be deleted."""
    for folder in _create_workspace(options).teardown():
        print(folder)


def _print_retired_folders(*tables: Table) -> None:
    for folder in filter(None, map(Table.retired_folder, tables)):
        print(folder)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _create_workspace(options: Namespace) -> Workspace:
    return Workspace(_get_spark_session(), options.folder, options.database)


def _create_bus_source(options: Namespace) -> BusSource:
    if options.format == "kafka":
        return BusSource.kafka(dict(options.option))
    path = options.source or BusSource.retained(options.tables).path
    return BusSource(path, options.format, dict(options.option))


def _build_parser() -> ArgumentParser:
    tables, bus, workspace, layer, result = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument("--tables", required=True, help="folder of the input tables")
    bus.add_argument(
        "--source", help="path of the messages; default: those among the tables"
    )
    bus.add_argument("--format", default="parquet", help="kafka or a file format")
    bus.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    workspace.add_argument(
        "--folder", required=True, help="folder of the layers and checkpoints"
    )
    workspace.add_argument(
        "--database", default="telemetry", help="database of the layers"
    )
    layer.add_argument("layer", choices=LAYERS)
    result.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    result.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = ArgumentParser(prog="kelvinlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        text = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", _jobs)
    add_command("run", _run, tables, result).add_argument(
        "job", choices=JOBS, metavar="JOB"
    )
    flow = add_command("flow", _flow, tables, bus, workspace, result)
    flow.add_argument(
        "--start",
        type=_parse_start_position,
        default="earliest",
        help="earliest, latest or a time",
    )
    flow.add_argument(
        "--every",
        type=_parse_duration,
        help="run on, with a batch every so many seconds",
    )
    flow.add_argument(
        "--duration", type=_parse_duration, default="1800", help="seconds to run on for"
    )
    add_command("refresh", _refresh, tables, workspace)
    add_command("rebuild", _rebuild, tables, bus, workspace)
    add_command("replay-errors", _replay_errors, workspace, result)
    add_command("files", _files, layer, workspace, result)
    compaction = add_command("compact", _compact, layer, workspace)
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    retention = add_command("purge", _purge, layer, workspace)
    retention.add_argument(
        "--before",
        type=_parse_timestamp,
        required=True,
        help="ISO 8601, UTC by default",
    )
    add_command("end", _end, workspace)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_duration(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else _parse_timestamp(text)

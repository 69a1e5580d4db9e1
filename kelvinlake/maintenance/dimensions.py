"""Creation and refresh of the dimension tables in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from kelvinlake.schemas import LOCATIONS, SENSORS
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace


def get_dimension_tables(
    workspace: Workspace, registry: Registry
) -> list[tuple[Table, DataFrame]]:
    """Return the ``locations`` and ``sensors`` tables, each paired with its ``registry`` rows."""
    return [
        (workspace.table("locations", LOCATIONS), registry.locations),
        (workspace.table("sensors", SENSORS), registry.sensors()),
    ]


def set_up_dimensions(workspace: Workspace, registry: Registry) -> None:
    """Create the database and the dimension tables if they do not exist."""
    for table, df in get_dimension_tables(workspace, registry):
        if not workspace.spark.catalog.tableExists(workspace.catalog_name(table.name)):
            if not table.exists():
                table.replace(df)
            workspace.publish(table)


def refresh_dimensions(workspace: Workspace, registry: Registry) -> None:
    """Overwrite the dimension tables. The pipeline picks them up in its next micro-batch.

    Prefer calling this between runs, because a batch that reads the tables concurrently fails.
    """
    for table, df in get_dimension_tables(workspace, registry):
        table.replace(df)
        workspace.publish(table)


def stored_fleet(workspace: Workspace) -> DataFrame:
    """Return the currently monitored devices from the catalog's dimension tables."""
    for table_name in ("sensors", "locations"):
        workspace.spark.catalog.refreshTable(workspace.catalog_name(table_name))
    return workspace.view("sensors").join(workspace.view("locations"), "l_id")


def setup_dimension_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a new database and return its ``sensors`` table: all devices of a known type."""
    workspace = ScratchWorkspace(spark)
    set_up_dimensions(workspace, Registry.load(spark, folder))
    return workspace.view("sensors").orderBy("device_id")

"""Register stored tables in the catalog so they can be queried by name in SQL.

All tables are external: dropping one from the catalog does not delete its files.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.storage.table import DATE_COLUMN, NULL_PARTITION, Table

# Catalog comment that distinguishes library-owned entries from user-created ones.
OWNERSHIP_MARKER = "maintained by kelvinlake"


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(table: Table, name: str) -> None:
    """Create an external table at the table's path if it is missing, and add its partitions."""
    table.make_folder()
    partition_clause = f"PARTITIONED BY ({DATE_COLUMN} DATE)" if table.dated_by else ""
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING PARQUET {partition_clause} "
        f"LOCATION {to_sql_literal(table.path)} COMMENT {to_sql_literal(OWNERSHIP_MARKER)}"
    )
    refresh_table(table, name, table.dates())


def refresh_table(table: Table, name: str, dates: Collection[str]) -> None:
    """Add any missing partitions for ``dates`` and refresh the table, without listing files."""
    if table.dated_by and dates:
        values = (
            "NULL" if date == NULL_PARTITION else to_sql_literal(date) for date in dates
        )
        partition_specs = " ".join(
            f"PARTITION ({DATE_COLUMN} = {value})" for value in values
        )
        table.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    table.spark.catalog.refreshTable(name)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Return the position, name and type of each non-partition column of a catalog table."""
    columns = (
        column for column in spark.catalog.listColumns(name) if not column.isPartition
    )
    column_structs = (
        F.struct(
            F.lit(position).alias("col_position"),
            F.lit(column.name.lower()).alias("col_name"),
            F.lit(column.dataType.lower()).alias("data_type"),
        )
        for position, column in enumerate(columns, start=1)
    )
    return spark.range(1).select(F.inline(F.array(*column_structs)))

"""Retraction, across all layers, of recent readings from sensors that failed inspection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import add_duration
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.bronze import read_bronze_history
from kelvinlake.plans.gold import alarm_counts
from kelvinlake.plans.silver import enrich
from kelvinlake.schemas import BRONZE
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.merge import get_latest_rows
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace


def get_retracted_readings_table(workspace: Workspace) -> Table:
    """Return the quarantine table for retracted bronze rows."""
    return workspace.table("retracted_readings", BRONZE, workspace.bronze.dated_by)


def find_suspect_periods(inspections: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the ``since`` to ``until`` interval for each device whose latest result is a fault."""
    findings_df = inspections.dropna(subset="found_faulty")
    latest_df = get_latest_rows(
        findings_df, ["device_id"], ["inspected_at", "inspection_id"]
    )
    since = add_duration("inspected_at", -lookback)
    until = F.col("inspected_at")
    faulty_df = latest_df.filter("found_faulty")
    return faulty_df.select("device_id", since.alias("since"), until.alias("until"))


def retract(
    workspace: Workspace,
    inspections: DataFrame,
    lookback: timedelta = timedelta(hours=48),
) -> None:
    """Quarantine the readings in suspect periods, and correct silver and gold.

    Only affected date partitions are rewritten. Bronze is updated last and every earlier step is
    idempotent, so an interrupted run is completed by the next one. The pipeline's streams must be
    stopped and caught up.
    """
    periods_df = materialize(find_suspect_periods(inspections, lookback))

    def filter_readings(df: DataFrame, suspect: bool) -> DataFrame:
        in_period = (
            F.col("event_time").between(F.col("since"), F.col("until")).eqNullSafe(True)
        )
        joined_df = lookup_join(df, periods_df, ["device_id"], "left")
        return joined_df.filter(in_period == suspect).select(*df.columns)

    bronze = workspace.bronze
    silver = workspace.silver
    quarantine = get_retracted_readings_table(workspace)
    period_ends_df = periods_df.select(F.col("until").alias("event_time"))
    suspect_df = materialize(
        filter_readings(
            bronze.read_around(period_ends_df, "event_time", lookback), suspect=True
        )
    )
    dates = bronze.dates_of(suspect_df)
    for layer in (bronze, silver):
        layer.require_followed(dates)
    quarantine.append(suspect_df.exceptAll(quarantine.read(dates)))
    silver.rewrite(
        dates, lambda df: filter_readings(df, suspect=False), rebalance=False
    )
    workspace.gold.rewrite(dates, lambda _: alarm_counts(silver.read(dates)))
    bronze.rewrite(
        dates, lambda df: filter_readings(df, suspect=False), rebalance=False
    )


def retract_faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, retract the 48 hours before failed inspections, and count per device."""
    workspace = ScratchWorkspace(spark)
    workspace.bronze.append(read_bronze_history(spark, folder))
    silver_df = enrich(workspace.bronze.read(), Registry.load(spark, folder).fleet())
    workspace.silver.append(
        silver_df, rebalance=False
    )  # Bronze is already partitioned by date.
    workspace.gold.append(alarm_counts(workspace.silver.read()))
    retract(workspace, read_table(spark, folder, "inspections"))

    tables_by_metric = {
        "retracted_rows": get_retracted_readings_table(workspace),
        "bronze_rows": workspace.bronze,
        "silver_rows": workspace.silver,
    }
    metrics_df = workspace.gold.read().select(
        "device_id",
        F.lit(1).alias("gold_windows"),
        F.col("no_of_alarms").alias("gold_alarms"),
    )
    for metric, table in tables_by_metric.items():
        metrics_df = metrics_df.unionByName(
            table.read().select("device_id", F.lit(1).alias(metric)), True
        )
    metric_cols = (*tables_by_metric, "gold_windows", "gold_alarms")
    return metrics_df.groupBy("device_id").agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in metric_cols)
    )

"""The device registry, which maps each device to its sensor type and location."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kelvinlake.sources.dataset import read_table

LIMIT_COLUMNS = ("min_accept_temp", "max_accept_temp")


@dataclass(frozen=True)
class Registry:
    """The three dimension tables, each with one row per ID."""

    devices: DataFrame
    sensor_types: DataFrame
    locations: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Registry":
        """Load the registry from an input folder."""
        return cls(
            devices=read_table(spark, folder, "devices"),
            sensor_types=read_table(spark, folder, "sensor_types"),
            locations=read_table(spark, folder, "locations"),
        )

    def sensors(self) -> DataFrame:
        """Join devices to their sensor types, dropping devices with an unknown type."""
        return self.devices.withColumnRenamed("s_st_id", "st_id").join(
            self.sensor_types, "st_id"
        )

    def fleet(self) -> DataFrame:
        """Return monitored devices (known type and location) with all dimension attributes.

        Pre-joining the dimensions lets readings be enriched with one join instead of three.
        """
        return self.sensors().join(self.locations, "l_id")

    def limits(self) -> DataFrame:
        """Return only the columns needed for alarms: each monitored device's IDs and limits."""
        return self.fleet().select("device_id", "st_id", "l_id", *LIMIT_COLUMNS)

"""Predict one hour ahead whether a sensor will leave its accepted range.

A logistic model is trained on historical alarm-free ("quiet") hours. Its features include the
hour's minimum margin to a limit and the device's past alarm rates, both after a quiet hour and at
the upcoming hour of day. An hour's risk therefore does not depend on messages from other hours.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import HOUR, period_start, add_duration, utc_hour
from kelvinlake.learning.linear import fit_logistic, probability
from kelvinlake.operators.skew import spread
from kelvinlake.plans.bronze import filter_accepted, decode, with_wire_device_id
from kelvinlake.plans.silver import flag_alerts, read_flagged_history, is_alarm
from kelvinlake.schemas import DOUBLE, INT, LONG, READINGS, STRING, TIMESTAMP, schema
from kelvinlake.session import materialize
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.merge import cached, get_latest_rows
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

_HOUR_KEY = ["device_id", "hour_start"]
_HOURLY_SUMMARY_SCHEMA = schema(
    device_id=LONG, hour_start=TIMESTAMP, n_readings=LONG, n_alarms=LONG, margin=DOUBLE
)
_RISKS_SCHEMA = schema(_HOURLY_SUMMARY_SCHEMA, risk=DOUBLE)
_WEIGHTS_SCHEMA = schema(feature=STRING, weight=DOUBLE)
# Per device and hour of day: counts of labelled hours and of those followed by an alarm.
_ALARM_STATS_SCHEMA = schema(
    device_id=LONG,
    hour_of_day=INT,
    quiet=LONG,
    onsets=LONG,
    at_hour=LONG,
    alarms_at_hour=LONG,
)
_FEATURES = ("log_margin", "closeness", "log_readings", "onset_odds", "hourly_odds")
# Cap on the margin to the nearest limit, in degrees; larger margins do not affect the risk.
_SAFE_MARGIN = 50.0
# Each device's alarm rate is smoothed with this many pseudo-observations at a typical rate.
_PRIOR_HOURS, _PRIOR_RATE = 8, 0.05


def train_warning_model(workspace: Workspace, silver_df: DataFrame) -> None:
    """Train on historical readings with limits and alert flags, overwriting any stored model."""
    hourly_df = materialize(
        _with_label(_aggregate_hourly(silver_df)).dropna(subset="alarm_followed")
    )
    hourly_df = hourly_df.withColumn("hour_of_day", utc_hour("hour_start"))
    is_alarm_free = F.col("n_alarms") == 0
    alarm_followed = F.col("alarm_followed")
    device_key = ["device_id"]
    hour_of_day_key = ["device_id", "hour_of_day"]
    count_specs = {
        "quiet": (F.count_if(is_alarm_free), Window.partitionBy(device_key)),
        "onsets": (
            F.count_if(is_alarm_free & alarm_followed),
            Window.partitionBy(device_key),
        ),
        "at_hour": (F.count("*"), Window.partitionBy(hour_of_day_key)),
        "alarms_at_hour": (
            F.count_if(alarm_followed),
            Window.partitionBy(hour_of_day_key),
        ),
    }
    totals = (
        F.sum(count).over(window).alias(name)
        for name, (count, window) in count_specs.items()
    )
    _alarm_stats_table(workspace).replace(
        hourly_df.groupBy(hour_of_day_key).agg(*totals)
    )
    # Count only preceding hours, as at scoring time, to avoid target leakage.
    running_counts = {
        name: count.over(
            window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
        )
        for name, (count, window) in count_specs.items()
    }
    examples = hourly_df.withColumns(running_counts).filter(is_alarm_free)
    weights = fit_logistic(
        materialize(_with_features(examples)), _FEATURES, "alarm_followed"
    )
    _weights_table(workspace).replace(
        workspace.spark.createDataFrame(weights.items(), _WEIGHTS_SCHEMA)
    )


def start_warnings(
    workspace: Workspace, source: BusSource, limits: DataFrame
) -> StreamingQuery:
    """Start scoring the hours each micro-batch updates with the stored model, late data included."""
    risks_table = _risks_table(workspace)
    risk = probability(dict(sorted(_weights_table(workspace).read().collect())))

    def score_batch(messages: DataFrame, batch: Batch) -> None:
        readings = filter_accepted(decode(spread(messages))).select(*READINGS.names)
        with cached(_aggregate_hourly(flag_alerts(readings, limits))) as updates_df:
            existing_df = risks_table.read_around(updates_df, "hour_start").join(
                updates_df, _HOUR_KEY, "semi"
            )
            combined_df = (
                get_latest_rows(existing_df, _HOUR_KEY, ["n_readings"])
                .drop("risk")
                .unionByName(updates_df)
            )
            hourly_df = combined_df.groupBy(_HOUR_KEY).agg(
                F.sum("n_readings").alias("n_readings"),
                F.sum("n_alarms").alias("n_alarms"),
                F.min("margin").alias("margin"),
            )
            scored_df = _with_features(
                _with_alarm_stats(hourly_df, workspace)
            ).withColumn("risk", risk)
            risks_table.append(scored_df, batch)

    stream_df = source.stream(workspace.spark, paced=True).select("body")
    return workspace.start_batches("warnings", stream_df, score_batch)


def get_current_risks(workspace: Workspace) -> DataFrame:
    """Return each alarm-free device-hour's risk and whether an alarm followed (null if unknown)."""
    hourly_df = _with_label(
        get_latest_rows(_risks_table(workspace).read(), _HOUR_KEY, ["n_readings"])
    )
    alarm_free_df = hourly_df.filter(F.col("n_alarms") == 0)
    return alarm_free_df.select(*_HOUR_KEY, "n_readings", "alarm_followed", "risk")


def _risks_table(workspace: Workspace) -> Table:
    """Return the risks table: one row per device-hour and batch, versioned by ``n_readings``."""
    return workspace.table("alarm_risks", _RISKS_SCHEMA, "hour_start")


def _alarm_stats_table(workspace: Workspace) -> Table:
    return workspace.table("warning_habits", _ALARM_STATS_SCHEMA)


def _weights_table(workspace: Workspace) -> Table:
    return workspace.table("warning_weights", _WEIGHTS_SCHEMA)


def _aggregate_hourly(silver_df: DataFrame) -> DataFrame:
    temperature = F.col("temperature")
    margins = F.col("max_accept_temp") - temperature, temperature - F.col(
        "min_accept_temp"
    )
    return (
        silver_df.dropna(subset="event_time")
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_alarm()).alias("n_alarms"),
            F.greatest(F.min(F.least(*margins, F.lit(_SAFE_MARGIN))), F.lit(0.0)).alias(
                "margin"
            ),
        )
    )


def _with_label(hourly_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("device_id").orderBy("hour_start")
    has_next_hour = F.lead("hour_start").over(window) == add_duration(
        "hour_start", HOUR
    )
    next_alarm_count = F.lead("n_alarms").over(window)
    return hourly_df.withColumn(
        "alarm_followed", F.when(has_next_hour, next_alarm_count > 0)
    )


def _with_alarm_stats(hourly_df: DataFrame, workspace: Workspace) -> DataFrame:
    keyed_df = hourly_df.withColumn("hour_of_day", utc_hour("hour_start"))
    join_keys = _ALARM_STATS_SCHEMA.names[:2]
    count_cols = _ALARM_STATS_SCHEMA.names[2:]
    return keyed_df.join(
        _alarm_stats_table(workspace).read(), join_keys, "left"
    ).fillna(0, count_cols)


def _with_features(hourly_df: DataFrame) -> DataFrame:
    feature_exprs = (
        F.log1p("margin"),
        F.exp(-F.col("margin")),
        F.log("n_readings"),
        _log_odds("onsets", "quiet"),
        _log_odds("alarms_at_hour", "at_hour"),
    )
    return hourly_df.withColumns(dict(zip(_FEATURES, feature_exprs, strict=True)))


def _log_odds(events_col: str, trials_col: str) -> Column:
    rate = (F.col(events_col) + _PRIOR_HOURS * _PRIOR_RATE) / (
        F.col(trials_col) + _PRIOR_HOURS
    )
    return F.log(rate / (1 - rate))


def stream_alarm_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Train on historical data and score each alarm-free device-hour in the retained messages."""
    workspace = ScratchWorkspace(spark)
    limits = Registry.load(spark, folder).limits()
    train_warning_model(workspace, read_flagged_history(spark, folder))
    finish(start_warnings(workspace, BusSource.retained(folder), limits))
    return with_wire_device_id(get_current_risks(workspace))

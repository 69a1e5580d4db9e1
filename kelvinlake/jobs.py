"""Built-in jobs, keyed by name. Each takes a SparkSession and a folder of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kelvinlake.learning.anomalies import learned_anomaly_scores
from kelvinlake.learning.faults import faulty_sensor_classifier
from kelvinlake.learning.forecast import temperature_forecast
from kelvinlake.learning.profiles import device_profile_clusters
from kelvinlake.learning.warning import stream_alarm_early_warning
from kelvinlake.maintenance.backfill import bronze_backfill_merge
from kelvinlake.maintenance.catch_up import gold_incremental_merge
from kelvinlake.maintenance.compaction import compact_bronze_table
from kelvinlake.maintenance.cycle import bronze_maintenance_cycle
from kelvinlake.maintenance.dimensions import setup_dimension_tables
from kelvinlake.maintenance.inventory import (
    bronze_device_counts,
    describe_silver_table,
    layer_file_inventory,
)
from kelvinlake.maintenance.rebuild import rebuild_layers_batch
from kelvinlake.maintenance.registry import registry_history, registry_upsert
from kelvinlake.maintenance.repair import error_queue_replay
from kelvinlake.maintenance.restate import silver_point_in_time
from kelvinlake.maintenance.retention import bronze_retention_purge
from kelvinlake.maintenance.retraction import retract_faulty_readings
from kelvinlake.maintenance.rollup import hourly_temperature_rollup
from kelvinlake.plans.bronze import decode_payloads
from kelvinlake.plans.gold import alarm_report
from kelvinlake.plans.silver import silver_enriched
from kelvinlake.quality.dimensions import dimension_integrity_audit
from kelvinlake.quality.drift import payload_schema_drift
from kelvinlake.quality.faults import (
    device_fault_rates,
    error_queue_triage,
    manufacturer_scorecard,
)
from kelvinlake.quality.lateness import device_arrival_delay, watermark_loss_by_delay
from kelvinlake.quality.reconciliation import (
    layer_reconciliation,
    unmatched_device_report,
)
from kelvinlake.quality.sequence import bus_sequence_gaps
from kelvinlake.quality.validation import bronze_strict_validation
from kelvinlake.reports.alarms import (
    alarm_rollup,
    plant_map_status,
    top_alarming_devices,
)
from kelvinlake.reports.clipping import sigma_clipped_limits
from kelvinlake.reports.fleet import (
    approx_active_devices,
    approx_chatty_devices,
    hot_sensor_detection,
)
from kelvinlake.reports.incidents import co_alarm_groups, site_wide_incidents
from kelvinlake.reports.limits import (
    approx_temperature_quantiles,
    limit_what_if,
    normal_acceptance_limits,
)
from kelvinlake.streaming.alarms import (
    stream_gold_alarm_report,
    stream_gold_closed_windows,
    stream_gold_upsert,
)
from kelvinlake.streaming.dedup import stream_dedup_ingest
from kelvinlake.streaming.devices import stream_device_state, stream_silent_devices
from kelvinlake.streaming.enrich import (
    stream_silver_enrich,
    stream_silver_live_registry,
)
from kelvinlake.streaming.faults import stream_fault_after_alarm
from kelvinlake.streaming.first_look import stream_first_look_stats
from kelvinlake.streaming.flow import bus_to_dashboard, teardown_workspace
from kelvinlake.streaming.ingest import (
    stream_bronze_ingest,
    stream_error_queue,
    stream_ingest_from_position,
)
from kelvinlake.streaming.notifications import stream_alarm_notifications
from kelvinlake.streaming.recovery import restart_after_stop
from kelvinlake.streaming.sessions import stream_alarm_sessions
from kelvinlake.streaming.sites import stream_site_sliding_stats
from kelvinlake.streaming.tidy import stream_auto_compaction
from kelvinlake.timeseries.agreement import site_sensor_agreement
from kelvinlake.timeseries.compliance import daily_time_in_range, temperature_excursions
from kelvinlake.timeseries.defects import (
    sensor_drift,
    stuck_sensor_runs,
    temperature_jumps,
)
from kelvinlake.timeseries.outliers import rolling_outliers
from kelvinlake.timeseries.sampling import reporting_gaps, resample_regular_grid
from kelvinlake.timeseries.shifts import temperature_change_points

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        decode_payloads,
        alarm_report,
        silver_enriched,
        stream_bronze_ingest,
        stream_error_queue,
        stream_first_look_stats,
        stream_silver_enrich,
        stream_gold_alarm_report,
        bus_to_dashboard,
        restart_after_stop,
        stream_ingest_from_position,
        teardown_workspace,
        stream_gold_closed_windows,
        stream_gold_upsert,
        stream_silver_live_registry,
        stream_dedup_ingest,
        stream_site_sliding_stats,
        stream_alarm_sessions,
        stream_alarm_notifications,
        stream_device_state,
        stream_silent_devices,
        stream_fault_after_alarm,
        setup_dimension_tables,
        bronze_device_counts,
        describe_silver_table,
        layer_file_inventory,
        compact_bronze_table,
        error_queue_replay,
        rebuild_layers_batch,
        bronze_backfill_merge,
        gold_incremental_merge,
        registry_upsert,
        registry_history,
        silver_point_in_time,
        hourly_temperature_rollup,
        bronze_retention_purge,
        layer_reconciliation,
        error_queue_triage,
        device_fault_rates,
        unmatched_device_report,
        dimension_integrity_audit,
        bronze_strict_validation,
        bus_sequence_gaps,
        watermark_loss_by_delay,
        device_arrival_delay,
        manufacturer_scorecard,
        plant_map_status,
        normal_acceptance_limits,
        hot_sensor_detection,
        alarm_rollup,
        top_alarming_devices,
        site_wide_incidents,
        limit_what_if,
        approx_temperature_quantiles,
        approx_active_devices,
        approx_chatty_devices,
        sigma_clipped_limits,
        co_alarm_groups,
        temperature_excursions,
        daily_time_in_range,
        reporting_gaps,
        resample_regular_grid,
        rolling_outliers,
        temperature_jumps,
        stuck_sensor_runs,
        sensor_drift,
        temperature_change_points,
        site_sensor_agreement,
        device_profile_clusters,
        temperature_forecast,
        faulty_sensor_classifier,
        learned_anomaly_scores,
        stream_alarm_early_warning,
        bronze_maintenance_cycle,
        retract_faulty_readings,
        payload_schema_drift,
        stream_auto_compaction,
    )
}

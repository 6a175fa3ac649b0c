"""Jobs and reports, organized by domain.

A *job* takes DataFrames, sources and tables, and is run by a scheduler or from the command line. A
*query*, exported here, takes ``(spark, data_dir)`` and returns a DataFrame computed from the input
tables in that directory. A query that wraps a job runs it against a scratch warehouse and returns
the data the job wrote.
"""

from depotflow.plans.containers.contents import item_current_tare, tare_contents_status
from depotflow.plans.containers.tracing import (
    item_tare_groups,
    loss_contact_distance,
    relabelled_item_writeoffs,
)
from depotflow.plans.items.current_state import (
    current_state_merge,
    current_state_rebuild,
    current_table_compaction,
    item_current_state,
    latest_item_states,
    stored_current_states,
)
from depotflow.plans.items.history import (
    daily_state_stock,
    item_state_as_of,
    item_state_history,
    state_history_late_repair,
)
from depotflow.plans.items.ingest import (
    buffer_insert_audit,
    buffered_log_ingest,
    literal_inserts_to_current,
    log_clustered_by_item,
    stream_log_dedup,
    view_without_backfill,
)
from depotflow.plans.items.journeys import (
    common_item_routes,
    delivery_lead_times,
    dwell_time_quantiles,
    state_transitions,
    unusual_item_journeys,
)
from depotflow.plans.items.live import (
    stream_hourly_state_counts,
    stream_state_change_feed,
    stream_state_stock,
)
from depotflow.plans.items.log_health import (
    heavy_barcodes,
    log_arrival_profile,
    state_tie_conflicts,
)
from depotflow.plans.items.retention import log_retention_archive
from depotflow.plans.items.sessions import stream_scan_sessions
from depotflow.plans.items.status import item_status_mart, stalled_items
from depotflow.plans.items.volume import distinct_items_rollup, scan_volume_forecast
from depotflow.plans.losses.mart import (
    loss_counts,
    loss_mart_load_changes,
    loss_mart_reconciliation,
    loss_mart_refresh_and_sync,
    loss_mart_subtotals,
    refreshed_loss_mart,
    stream_loss_mart_sync,
)
from depotflow.plans.losses.risk import (
    item_loss_risk,
    loss_rate_by_state,
    loss_reason_suggestion,
    state_loss_probability,
)
from depotflow.plans.losses.scans import (
    loss_last_state_check,
    lost_item_screen,
    scan_loss_lookup,
)
from depotflow.plans.losses.sightings import stream_lost_items_seen_again
from depotflow.plans.losses.writeoffs import loss_writeoff_reconciliation
from depotflow.plans.places.directory import (
    block_office_history,
    office_place_summary,
    stream_place_directory,
)
from depotflow.plans.places.enrichment import (
    open_date_backfill,
    places_with_open_dates,
    storage_place_enrichment,
    stream_changing_office_lookup,
)
from depotflow.plans.places.offices import (
    office_csv_load,
    office_dimension_upsert,
    office_lookup_audit,
)
from depotflow.plans.places.redrive import dead_letter_redrive
from depotflow.plans.places.writeoffs import top_writeoff_places, writeoffs_by_office
from depotflow.plans.quality.gaps import (
    block_quality_clusters,
    missing_value_patterns,
    quality_rates_by_block,
)
from depotflow.plans.quality.monitoring import (
    quality_alerts,
    state_mix_drift,
    stream_quality_monitor,
)
from depotflow.plans.quality.names import id_name_conflicts, writeoff_name_backfill
from depotflow.plans.quality.report import (
    daily_quality_report,
    exact_daily_quality,
    hourly_quality_profile,
    quality_report_late_refresh,
)
from depotflow.plans.quality.timeliness import input_freshness, writeoff_booking_delays
from depotflow.plans.quality.validation import barcode_integrity, writeoff_quality_gate
from depotflow.plans.topics.inspection import (
    topic_field_census,
    topic_offset_gaps,
    topic_replay_as_text,
)
from depotflow.plans.topics.ledger import stream_batch_ledger
from depotflow.plans.topics.routing import stream_topic_routing
from depotflow.plans.topics.transcript import stream_topic_as_text

__all__ = [
    "barcode_integrity",
    "block_office_history",
    "block_quality_clusters",
    "buffer_insert_audit",
    "buffered_log_ingest",
    "common_item_routes",
    "current_state_merge",
    "current_state_rebuild",
    "current_table_compaction",
    "daily_quality_report",
    "daily_state_stock",
    "dead_letter_redrive",
    "delivery_lead_times",
    "distinct_items_rollup",
    "dwell_time_quantiles",
    "exact_daily_quality",
    "heavy_barcodes",
    "hourly_quality_profile",
    "id_name_conflicts",
    "input_freshness",
    "item_current_state",
    "item_current_tare",
    "item_loss_risk",
    "item_state_as_of",
    "item_state_history",
    "item_status_mart",
    "item_tare_groups",
    "latest_item_states",
    "literal_inserts_to_current",
    "log_arrival_profile",
    "log_clustered_by_item",
    "log_retention_archive",
    "loss_contact_distance",
    "loss_counts",
    "loss_last_state_check",
    "loss_mart_load_changes",
    "loss_mart_reconciliation",
    "loss_mart_refresh_and_sync",
    "loss_mart_subtotals",
    "loss_rate_by_state",
    "loss_reason_suggestion",
    "loss_writeoff_reconciliation",
    "lost_item_screen",
    "missing_value_patterns",
    "office_csv_load",
    "office_dimension_upsert",
    "office_lookup_audit",
    "office_place_summary",
    "open_date_backfill",
    "places_with_open_dates",
    "quality_alerts",
    "quality_rates_by_block",
    "quality_report_late_refresh",
    "refreshed_loss_mart",
    "relabelled_item_writeoffs",
    "scan_loss_lookup",
    "scan_volume_forecast",
    "stalled_items",
    "state_history_late_repair",
    "state_loss_probability",
    "state_mix_drift",
    "state_tie_conflicts",
    "state_transitions",
    "storage_place_enrichment",
    "stored_current_states",
    "stream_batch_ledger",
    "stream_changing_office_lookup",
    "stream_hourly_state_counts",
    "stream_log_dedup",
    "stream_loss_mart_sync",
    "stream_lost_items_seen_again",
    "stream_place_directory",
    "stream_quality_monitor",
    "stream_scan_sessions",
    "stream_state_change_feed",
    "stream_state_stock",
    "stream_topic_as_text",
    "stream_topic_routing",
    "tare_contents_status",
    "top_writeoff_places",
    "topic_field_census",
    "topic_offset_gaps",
    "topic_replay_as_text",
    "unusual_item_journeys",
    "view_without_backfill",
    "writeoff_booking_delays",
    "writeoff_name_backfill",
    "writeoff_quality_gate",
    "writeoffs_by_office",
]

"""Name-to-job map of every runnable job, for the command line and the test suite."""

from __future__ import annotations

from courierlens.plans import dashboard
from courierlens.plans import feeds
from courierlens.plans import lifecycle
from courierlens.plans import quality
from courierlens.plans import rollups
from courierlens.plans import streams
from courierlens.plans import windows

JOBS = {
    "revenue_windows": windows.revenue_windows,
    "revenue_windows_placed": windows.revenue_windows_placed,
    "late_window_revisions": windows.late_window_revisions,
    "cancellation_windows": windows.cancellation_windows,
    "delivery_windows": windows.delivery_windows,
    "fleet_windows": windows.fleet_windows,
    "fleet_windows_approx": windows.fleet_windows_approx,
    "waiting_windows": windows.waiting_windows,
    "available_windows": windows.available_windows,
    "available_windows_approx": windows.available_windows_approx,
    "delivery_baseline_windows": windows.delivery_baseline_windows,
    "courier_utilisation": windows.courier_utilisation,
    "demand_heatmap": windows.demand_heatmap,
    "active_couriers": windows.active_couriers,
    "feed_throughput": windows.feed_throughput,
    "drop_flagged": feeds.drop_flagged,
    "dedup_events": feeds.dedup_events,
    "select_events": feeds.select_events,
    "scope_events": feeds.scope_events,
    "valid_deliveries": feeds.valid_deliveries,
    "classify_speed": feeds.classify_speed,
    "offline_mid_delivery": feeds.offline_mid_delivery,
    "kpi_safe_orders": feeds.kpi_safe_orders,
    "kpi_safe_pings": feeds.kpi_safe_pings,
    "union_feeds": feeds.union_feeds,
    "conform_order_events": feeds.conform_order_events,
    "conform_courier_pings": feeds.conform_courier_pings,
    "revenue_by_zone_platform": rollups.revenue_by_zone_platform,
    "revenue_by_zone": rollups.revenue_by_zone,
    "revenue_pivot": rollups.revenue_pivot,
    "cancellation_rollup": rollups.cancellation_rollup,
    "delivery_rollup": rollups.delivery_rollup,
    "fleet_rollup": rollups.fleet_rollup,
    "fleet_status_totals": rollups.fleet_status_totals,
    "fleet_alert_totals": rollups.fleet_alert_totals,
    "fleet_speed_pivot": rollups.fleet_speed_pivot,
    "fleet_battery_pivot": rollups.fleet_battery_pivot,
    "delivery_spikes": rollups.delivery_spikes,
    "latest_change": rollups.latest_change,
    "spike_counts": rollups.spike_counts,
    "demand_supply": rollups.demand_supply,
    "demand_supply_windows": rollups.demand_supply_windows,
    "headline_kpis": dashboard.headline_kpis,
    "feed_freshness": dashboard.feed_freshness,
    "orders_per_hour": dashboard.orders_per_hour,
    "revenue_per_hour": dashboard.revenue_per_hour,
    "orders_by_zone": dashboard.orders_by_zone,
    "cancellation_reasons": dashboard.cancellation_reasons,
    "fleet_status_by_zone": dashboard.fleet_status_by_zone,
    "prep_times": dashboard.prep_times,
    "prep_percentiles": dashboard.prep_percentiles,
    "prep_percentiles_approx": dashboard.prep_percentiles_approx,
    "speed_histogram": dashboard.speed_histogram,
    "speed_anomaly_share": dashboard.speed_anomaly_share,
    "awaiting_vs_idle": dashboard.awaiting_vs_idle,
    "zone_cancel_rate": dashboard.zone_cancel_rate,
    "surge_score": dashboard.surge_score,
    "latest_events": dashboard.latest_events,
    "window_leaderboard": dashboard.window_leaderboard,
    "top_windows": dashboard.top_windows,
    "worst_zone": dashboard.worst_zone,
    "earliest_events": dashboard.earliest_events,
    "zone_alerts": dashboard.zone_alerts,
    "metric_leaderboards": dashboard.metric_leaderboards,
    "dashboard_report": dashboard.dashboard_report,
    "duplicate_rate": quality.duplicate_rate,
    "late_arrival_rate": quality.late_arrival_rate,
    "edge_case_summary": quality.edge_case_summary,
    "data_quality_report": quality.data_quality_report,
    "delay_distribution": quality.delay_distribution,
    "delay_distribution_approx": quality.delay_distribution_approx,
    "sla_breaches": quality.sla_breaches,
    "anomaly_events": quality.anomaly_events,
    "handoff_check": quality.handoff_check,
    "watermark_coverage": quality.watermark_coverage,
    "zone_hourly_sla": quality.zone_hourly_sla,
    "assignment_intervals": lifecycle.assignment_intervals,
    "order_lifecycles": lifecycle.order_lifecycles,
    "lifecycle_funnel": lifecycle.lifecycle_funnel,
    "late_delivery_causes": lifecycle.late_delivery_causes,
    "order_backlog": lifecycle.order_backlog,
    "dispatch_review": lifecycle.dispatch_review,
    "demand_forecast": lifecycle.demand_forecast,
    "courier_workload": lifecycle.courier_workload,
    "delivery_trips": lifecycle.delivery_trips,
    "reconcile_feeds": lifecycle.reconcile_feeds,
    "join_order_pings": lifecycle.join_order_pings,
    "enrich_order_events": lifecycle.enrich_order_events,
    "assign_zone": lifecycle.assign_zone,
    "courier_sessions": lifecycle.courier_sessions,
    "restaurant_performance": lifecycle.restaurant_performance,
    "courier_daily_activity": lifecycle.courier_daily_activity,
    "zone_scorecard": lifecycle.zone_scorecard,
    "enrich_pings": lifecycle.enrich_pings,
    "delivery_eta_model": lifecycle.delivery_eta_model,
    "land_order_events": streams.land_order_events,
    "land_courier_pings": streams.land_courier_pings,
    "message_decode_audit": streams.message_decode_audit,
    "partition_load": streams.partition_load,
    "broker_to_metrics": streams.broker_to_metrics,
    "publish_order_messages": streams.publish_order_messages,
    "export_feed_avro": streams.export_feed_avro,
    "export_feed_json": streams.export_feed_json,
    "scan_landed": streams.scan_landed,
    "scan_recent_files": streams.scan_recent_files,
    "streaming_revenue_windows": streams.streaming_revenue_windows,
    "stream_window_metrics": streams.stream_window_metrics,
    "current_window_table": streams.current_window_table,
    "join_order_pings_stream": streams.join_order_pings_stream,
    "enrich_pings_stream": streams.enrich_pings_stream,
    "dedup_pings_stream": streams.dedup_pings_stream,
    "courier_sessions_stream": streams.courier_sessions_stream,
    "courier_utilisation_stream": streams.courier_utilisation_stream,
    "late_stream_rows": streams.late_stream_rows,
    "order_tracker": streams.order_tracker,
}

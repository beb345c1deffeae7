"""Every query with equivalent SQL, and the job that computes it."""

from hangarflow.operators import (aggregates, aircraft, asof, audit, forecast, master, matching,
                                  material_lists, overview, recommend, reconcile, trends)
from hangarflow.plans import forecasting, intake, jobs, streams
from hangarflow.sources import ingest, profiling, tables
from hangarflow.streaming import alerts, consumption

EQUIVALENT_SQL = {
    "load_workpacks": tables.TYPED_WORKPACKS_SQL,
    "load_consumption": tables.KEPT_LINES_SQL,
    "load_typed_tables": jobs.LOAD_TYPED_TABLES_SQL,
    "load_utilization": jobs.LOAD_UTILIZATION_SQL,
    "load_planned_material": jobs.LOAD_PLANNED_MATERIAL_SQL,
    "master_view": master.MASTER_VIEW_SQL,
    "utilization_asof": asof.UTILIZATION_ASOF_SQL,
    "match_direct": matching.MATCH_DIRECT_SQL,
    "match_interval": matching.MATCH_INTERVAL_SQL,
    "match_narrow": matching.MATCH_NARROW_SQL,
    "shared_movements": matching.SHARED_MOVEMENTS_SQL,
    "matched_consumption": matching.MATCHED_CONSUMPTION_SQL,
    "stream_workpack_consumption": matching.MATCHED_CONSUMPTION_SQL,
    "stream_overrun_alerts": alerts.OVERRUN_ALERTS_SQL,
    "stream_kept_consumption": consumption.KEPT_CONSUMPTION_SUMMARY_SQL,
    "planned_by_workpack": aggregates.PLANNED_BY_WORKPACK_SQL,
    "build_master_view": master.MASTER_VIEW_SQL,
    "ingest_uploads": ingest.INGEST_UPLOADS_SQL,
    "profile_workpack_values": profiling.PROFILE_WORKPACK_VALUES_SQL,
    "recommend_material": recommend.RECOMMEND_MATERIAL_SQL,
    **audit.AUDIT_SQL,
    **aggregates.AGGREGATES_SQL,
    **overview.OVERVIEW_SQL,
    **trends.TRENDS_SQL,
    **aircraft.AIRCRAFT_SQL,
    **reconcile.RECONCILE_SQL,
    **material_lists.LINE_LISTS_SQL,
    **forecast.FORECAST_SQL,
}


def job(name):
    for module in (jobs, forecasting, intake, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)

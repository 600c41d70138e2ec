"""DuckDB reference queries for the end-to-end pipeline runs, used by the tests."""

from spokehouse.functions import sql
from spokehouse.plans.curation import sql as curated
from spokehouse.plans.ingestion import sql as ingested
from spokehouse.plans.kpis import sql as kpis
from spokehouse.plans.validation import sql as validated

_JANUARY_CLOSE = "2026-02-01"
_VIEWS = kpis.views(ingested.backfilled, _JANUARY_CLOSE)

INCREMENTAL_FILE_LOAD = curated.merged_facts(
    validated.RENTALS_VALID,
    validated.rentals(ingested.backfilled, _JANUARY_CLOSE),
    flagged=curated.VIOLATES_ANOMALY_RULE,
)

MEDALLION_FULL_RUN = sql.union_all(
    *(
        f"SELECT '{name}' AS view_name, {channel}::VARCHAR AS channel, {value} AS value, {base} AS base "
        f"FROM ({_VIEWS[name]})"
        for name, channel, value, base in (
            ("kpi_anomaly_score", "NULL", "anomaly_percentage", "total"),
            ("kpi_avg_revenue", "channel", "avg_revenue", "total_rentals"),
            (
                "kpi_active_rider_engagement",
                "NULL",
                "active_rider_engagement_ratio",
                "total_count",
            ),
            ("kpi_fleet_health", "NULL", "fleet_health_index", "total_bikes"),
            ("kpi_revenue_by_channel", "channel", "total_revenue", "total_rentals"),
        )
    )
)

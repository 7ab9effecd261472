"""Registry of all queries by name. A query takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemart.jobs import (
    bronze_batches,
    dashboard,
    full_refresh,
    gated_refresh,
    gold_upserts,
    marts,
    pull,
    quarantine,
    raw_zone,
    star_check,
    stored_star,
    validation,
)
from casemart.jobs import unpack as ingestion
from casemart.plans.bronze import unpack
from casemart.plans.dashboard import backlog, capacity, risk, velocity
from casemart.plans.feed import history, versions
from casemart.plans.models import duration, impact, routing, themes
from casemart.plans.process import (
    conformance,
    discovery,
    forecast,
    paths,
    social,
    timeline,
)
from casemart.plans.quality import attribute_profile, audits, checks, drift, timestamps
from casemart.plans.star import attributes, dates, departments, issues, people, status
from casemart.streaming import (
    event_log,
    event_state,
    file_arrival,
    intake_monitor,
    owner_workload,
    risk_alerts,
    star_arrival,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_BY_SUBJECT: dict[str, tuple[Query, ...]] = {
    "jobs": (
        ingestion.unpack_job,
        marts.marts_job,
        full_refresh.full_refresh_job,
        validation.silver_validation_job,
        gated_refresh.gated_refresh_job,
        dashboard.dashboard_refresh_job,
        raw_zone.land_raw_files,
        quarantine.quarantine_malformed_files,
        bronze_batches.bronze_batch_overwrite,
        pull.watermark_pull_job,
        pull.watermark_backfill_job,
        stored_star.all_sources_star_job,
        gold_upserts.gold_issue_upsert,
        gold_upserts.dim_person_upsert,
        gold_upserts.bridge_people_upsert,
        gold_upserts.bridge_departments_upsert,
        gold_upserts.attribute_fact_upsert,
    ),
    "streams": (
        file_arrival.file_arrival_job,
        star_arrival.file_arrival_star_job,
        event_log.stream_event_log,
        event_state.stream_event_state,
        intake_monitor.stream_intake_monitor,
        owner_workload.stream_owner_workload,
        risk_alerts.stream_critical_risk_alerts,
    ),
    "bronze": (
        unpack.unpack_issues,
        unpack.unpack_people,
        unpack.unpack_departments,
        unpack.unpack_tags,
        unpack.unpack_attachments,
        unpack.unpack_events,
        unpack.unpack_custom_attributes,
    ),
    "feed": (
        versions.feed_flatten_children,
        versions.feed_attributes_to_rows,
        history.issue_version_history,
        history.watermark_missed_versions,
    ),
    "star": (
        issues.fct_issues,
        issues.fct_issues_strict,
        attributes.fct_issue_attributes,
        attributes.attribute_pivot,
        people.dim_person,
        people.bridge_issue_people,
        departments.dim_department,
        departments.bridge_issue_departments,
        dates.dim_date,
        status.hybrid_status,
    ),
    "quality": (
        checks.check_issue_id_unique,
        checks.check_referential_integrity,
        star_check.check_star_integrity,
        checks.check_mandatory_fields,
        timestamps.normalize_timestamps,
        timestamps.timestamp_format_audit,
        audits.clamped_duration_audit,
        audits.entry_lag_by_month,
        audits.status_conflicts,
        audits.person_identity_conflicts,
        drift.attribute_drift_report,
        drift.document_field_drift,
        attribute_profile.approx_attribute_profile,
    ),
    "dashboard": (
        velocity.mtti_mttr_by_type,
        velocity.mtti_mttr_by_department_month,
        velocity.mttr_rolling_trend,
        velocity.kpis_by_attribute_and_tag,
        velocity.approx_duration_percentiles,
        velocity.resolution_survival,
        backlog.backlog_trend_daily,
        backlog.backlog_aging_month_end,
        risk.open_risk_summary,
        risk.oldest_open_by_department,
        capacity.workload_by_person,
        capacity.workload_balance_by_department,
        capacity.approx_active_people,
        capacity.attachment_storage,
    ),
    "process": (
        timeline.issue_state_timeline,
        timeline.issue_state_as_of,
        timeline.daily_state_counts,
        timeline.time_in_state,
        paths.state_transition_graph,
        paths.process_variants,
        conformance.reopen_rates,
        conformance.lifecycle_conformance,
        discovery.process_model_discovery,
        forecast.expected_days_to_close,
        social.handover_network,
        social.handover_centrality,
        social.co_owner_groups,
    ),
    "models": (
        duration.predict_days_to_resolve,
        impact.predict_customer_impact,
        routing.suggest_department,
        themes.issue_theme_clusters,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for group in _QUERIES_BY_SUBJECT.values() for query in group
}


def describe_queries() -> str:
    """List all queries by subject, each with the first line of its docstring."""
    lines = []
    for subject, group in _QUERIES_BY_SUBJECT.items():
        lines += [
            subject,
            *(
                f"  {query.__name__}: {query.__doc__.splitlines()[0]}"
                for query in group
            ),
        ]
    return "\n".join(lines)

"""Registry of the jobs that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sluiceway.plans.access import activity, anomalies, audit, permissions, role_mining
from sluiceway.plans.cars import branching, delivery, extracts, prices, reconciliation
from sluiceway.plans.landing import bulk_load, file_profiles, scans, validation
from sluiceway.plans.quality import deliveries, profiles
from sluiceway.plans.sales import (
    incremental_join,
    joining,
    merging,
    publishing,
    reports,
    versioned_join,
)
from sluiceway.plans.users import inserts
from sluiceway.plans.workflows import (
    critical_path,
    datasets,
    deadlines,
    dependencies,
    failures,
    forecasts,
    provenance,
    runs,
    triggers,
    workers,
)
from sluiceway.streaming import refresh

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, list[Job]] = {
    "Customers and purchases": [
        joining.customer_purchases_join,
        joining.inner_join_all_columns,
        joining.unmatched_purchases,
        publishing.versioned_purchases_publish,
        versioned_join.versioned_customer_purchases,
        refresh.stream_refresh_join,
        incremental_join.incremental_customer_purchases,
        merging.customers_upsert,
        merging.customer_change_history,
        merging.assign_keys,
        reports.customers_by_country,
        reports.country_counts_by_delivery,
        reports.purchase_counts_by_customer,
        reports.country_revenue,
        reports.top_products_by_country,
    ],
    "Car listings": [
        branching.cars_branch_delivery,
        branching.route_rows,
        delivery.cars_to_database,
        reconciliation.cars_constraint_violations,
        reconciliation.cars_load_reconciliation,
        extracts.transform_chain,
        prices.car_price_estimates,
    ],
    "The users table": [
        inserts.users_table_lifecycle,
        inserts.users_constraint_violations,
    ],
    "Landed files": [
        scans.csv_scan_raw,
        scans.csv_scan_typed,
        scans.append_batches,
        scans.json_columns_encode,
        scans.json_columns_decode,
        validation.csv_file_validation,
        validation.csv_header_drift,
        file_profiles.csv_column_profile,
        file_profiles.csv_infer_column_types,
        bulk_load.table_copy_where,
    ],
    "Data quality": [
        profiles.table_column_profile,
        profiles.column_distinct_values,
        profiles.flag_null_cells,
        profiles.missing_cell_patterns,
        profiles.duplicate_key_report,
        profiles.preview_rows,
        profiles.approx_frequent_values,
        deliveries.approx_distinct_counts,
        deliveries.delivery_profile_drift,
    ],
    "Workflows": [
        deadlines.sla_misses,
        deadlines.sla_miss_notices,
        deadlines.sla_blocking_tasks,
        deadlines.sla_miss_summary,
        deadlines.sla_miss_causes,
        deadlines.sla_miss_streaks,
        deadlines.approx_task_finish_quantiles,
        forecasts.sla_miss_risk,
        forecasts.task_duration_forecast,
        failures.failure_alerts,
        failures.retry_outcomes,
        failures.failure_root_causes,
        runs.dag_run_outcomes,
        runs.missed_schedule_slots,
        runs.branch_choice_shares,
        critical_path.run_critical_path,
        workers.worker_queue_load,
        workers.worker_peak_concurrency,
        workers.queue_peak_backlog,
        triggers.dataset_trigger_runs,
        triggers.dataset_pending_inputs,
        triggers.missed_dataset_refreshes,
        triggers.run_input_versions,
        provenance.dataset_update_provenance,
        datasets.dataset_overview,
        datasets.dataset_version_faults,
        dependencies.dataset_lineage,
        dependencies.dag_dependency_groups,
        dependencies.task_dependency_levels,
    ],
    "Access": [
        permissions.effective_permissions,
        permissions.dag_access_counts,
        permissions.account_review,
        permissions.redundant_grants,
        audit.access_audit,
        audit.grant_change_impact,
        audit.grant_usage,
        audit.least_privilege_roles,
        activity.login_counts,
        activity.login_sessions,
        activity.approx_active_users,
        role_mining.role_mining,
        role_mining.proposed_role_members,
        anomalies.access_anomaly_scores,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}

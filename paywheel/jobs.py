"""Job registry. Each job takes ``(spark, data_dir)`` and leaves the tables in ``data_dir`` unmodified."""

from paywheel.plans.backup.audit import (
    backup_coverage,
    backup_fingerprints,
    backup_reconciliation,
)
from paywheel.plans.backup.incremental import (
    backup_lag,
    incremental_backup,
    pending_backup_rows,
)
from paywheel.plans.backup.keys import (
    approx_backup_probe,
    key_sequence_gaps,
    missing_key_ranges,
)
from paywheel.plans.backup.recovery import restore_from_backup, rollback_import
from paywheel.plans.basics.statements import (
    active_employee_payments,
    active_employees,
    all_earnings,
    append_latest_month,
    backup_ids,
    clear_impossible_terminations,
    feed_rows_not_in_backup,
    highest_earning_id,
    housekeeping_counts,
)
from paywheel.plans.cycle.backlog import catch_up_cycles
from paywheel.plans.cycle.monthly import payroll_cycle, payroll_cycle_year_end
from paywheel.plans.cycle.preview import payroll_cycle_preview
from paywheel.plans.cycle.restart import payroll_cycle_restart
from paywheel.plans.imports.cleared import import_cleared_bodies
from paywheel.plans.imports.corrections import merge_feed_corrections
from paywheel.plans.imports.environments import environment_diff, payroll_extract
from paywheel.plans.imports.load import (
    acceptance_rehearsal,
    import_monthly,
    import_supplementary,
    import_thirteenth,
)
from paywheel.plans.imports.text_exports import (
    align_drifted_files,
    import_extract_files,
)
from paywheel.plans.imports.validation import (
    feed_pay_outliers,
    feed_validation,
    import_preview,
)
from paywheel.plans.layouts.check import column_check
from paywheel.plans.layouts.drift import layout_drift_history
from paywheel.plans.layouts.mapping import suggest_column_mapping
from paywheel.plans.models.anomalies import feed_anomaly_scores
from paywheel.plans.models.forecast import delivery_check, payroll_forecast
from paywheel.plans.models.peer_pay import peer_pay_model
from paywheel.plans.models.separation import separation_risk
from paywheel.plans.portal.estimates import approx_distinct_payees, approx_pay_quantiles
from paywheel.plans.portal.publish import publish_portal_payroll
from paywheel.plans.portal.totals import payroll_bridge, payroll_totals, top_earners
from paywheel.plans.quality.keys import (
    dedupe_earnings,
    key_constraint_profile,
    unmatched_registrations,
)
from paywheel.plans.quality.missing_pay import (
    active_unpaid,
    payment_gaps,
    thirteenth_coverage,
)
from paywheel.plans.quality.overpayments import (
    double_payments,
    multiple_posts,
    paid_after_termination,
)
from paywheel.plans.quality.sampling import audit_sample
from paywheel.plans.register.careers import career_earnings
from paywheel.plans.register.headcount import monthly_headcount
from paywheel.plans.register.identity import (
    duplicate_employee_candidates,
    person_clusters,
    registration_chains,
)
from paywheel.plans.register.terminations import (
    active_status_matches,
    deactivate_terminated,
    sync_terminations,
    termination_changes,
)
from paywheel.plans.roster.contacts import (
    contact_roster,
    missing_payroll_notices,
    roster_changes,
)
from paywheel.plans.roster.problems import roster_line_problems
from paywheel.plans.runlog.counts import rows_affected_history, run_count_reconciliation
from paywheel.plans.runlog.order import run_order_audit
from paywheel.streaming.loads import stream_backup, stream_import, stream_terminations
from paywheel.streaming.monitors import (
    stream_feed_totals,
    stream_paid_after_separation,
    stream_run_sittings,
)

__all__ = [
    "all_earnings",
    "backup_ids",
    "active_employees",
    "highest_earning_id",
    "feed_rows_not_in_backup",
    "active_employee_payments",
    "append_latest_month",
    "clear_impossible_terminations",
    "housekeeping_counts",
    "backup_reconciliation",
    "backup_coverage",
    "backup_fingerprints",
    "backup_lag",
    "pending_backup_rows",
    "incremental_backup",
    "missing_key_ranges",
    "key_sequence_gaps",
    "approx_backup_probe",
    "restore_from_backup",
    "rollback_import",
    "merge_feed_corrections",
    "payroll_extract",
    "environment_diff",
    "import_monthly",
    "import_supplementary",
    "import_thirteenth",
    "import_cleared_bodies",
    "acceptance_rehearsal",
    "import_extract_files",
    "align_drifted_files",
    "feed_validation",
    "import_preview",
    "feed_pay_outliers",
    "column_check",
    "layout_drift_history",
    "suggest_column_mapping",
    "career_earnings",
    "monthly_headcount",
    "registration_chains",
    "person_clusters",
    "duplicate_employee_candidates",
    "sync_terminations",
    "deactivate_terminated",
    "active_status_matches",
    "termination_changes",
    "catch_up_cycles",
    "payroll_cycle",
    "payroll_cycle_year_end",
    "payroll_cycle_preview",
    "payroll_cycle_restart",
    "contact_roster",
    "roster_changes",
    "missing_payroll_notices",
    "roster_line_problems",
    "rows_affected_history",
    "run_count_reconciliation",
    "run_order_audit",
    "key_constraint_profile",
    "dedupe_earnings",
    "unmatched_registrations",
    "active_unpaid",
    "payment_gaps",
    "thirteenth_coverage",
    "double_payments",
    "paid_after_termination",
    "multiple_posts",
    "audit_sample",
    "approx_pay_quantiles",
    "approx_distinct_payees",
    "publish_portal_payroll",
    "payroll_totals",
    "payroll_bridge",
    "top_earners",
    "feed_anomaly_scores",
    "delivery_check",
    "payroll_forecast",
    "peer_pay_model",
    "separation_risk",
    "stream_backup",
    "stream_import",
    "stream_terminations",
    "stream_feed_totals",
    "stream_paid_after_separation",
    "stream_run_sittings",
]

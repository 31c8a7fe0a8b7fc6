"""Reconcile the warehouse and the portal, from row counts down to individual values."""

from cotejo.plans.reconciliation.counts import (
    audit_totals,
    count_verdicts,
    flagged_rows,
    mismatch_streaks,
    reconcile_counts,
    surplus_report,
)
from cotejo.plans.reconciliation.estimates import (
    approx_missing_screen,
    approx_side_overlap,
    sampled_audit,
)
from cotejo.plans.reconciliation.identities import (
    duplicate_identities,
    entity_scorecard,
    identity_differences,
    reports_after_closure,
    slice_fingerprints,
)
from cotejo.plans.reconciliation.missing import (
    consolidated_report,
    miscoded_row_pairs,
    missing_in_open_data,
    missing_in_warehouse,
    missing_row_causes,
)
from cotejo.plans.reconciliation.repairs import portal_repair_feed
from cotejo.plans.reconciliation.values import (
    control_totals,
    measure_differences,
    name_differences,
)

__all__ = [
    "approx_missing_screen",
    "approx_side_overlap",
    "audit_totals",
    "consolidated_report",
    "control_totals",
    "count_verdicts",
    "duplicate_identities",
    "entity_scorecard",
    "flagged_rows",
    "identity_differences",
    "measure_differences",
    "miscoded_row_pairs",
    "mismatch_streaks",
    "missing_in_open_data",
    "missing_in_warehouse",
    "missing_row_causes",
    "name_differences",
    "portal_repair_feed",
    "reconcile_counts",
    "reports_after_closure",
    "sampled_audit",
    "slice_fingerprints",
    "surplus_report",
]

"""Jobs that run audits, write their outputs by date and track their findings."""

from cotejo.plans.audit.allowance import allowance_false_alarms
from cotejo.plans.audit.follow_up import dated_folder_rerun, findings_ledger
from cotejo.plans.audit.history import daily_audit_backfill, full_audit_resume
from cotejo.plans.audit.notices import audit_notices, missed_audit_runs
from cotejo.plans.audit.run import daily_audit, full_history_audit, scheduled_audit

__all__ = [
    "allowance_false_alarms",
    "audit_notices",
    "daily_audit",
    "daily_audit_backfill",
    "dated_folder_rerun",
    "findings_ledger",
    "full_audit_resume",
    "full_history_audit",
    "missed_audit_runs",
    "scheduled_audit",
]

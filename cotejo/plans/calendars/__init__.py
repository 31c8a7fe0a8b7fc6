"""Business days, the audit schedule and deadlines."""

from cotejo.plans.calendars.days import business_calendar, holiday_calendar
from cotejo.plans.calendars.deadlines import (
    add_business_days,
    deadline_chains,
    deadline_compliance,
    statutory_due_dates,
    subtract_business_days,
    year_periods,
)
from cotejo.plans.calendars.schedule import audit_scope

__all__ = [
    "add_business_days",
    "audit_scope",
    "business_calendar",
    "deadline_chains",
    "deadline_compliance",
    "holiday_calendar",
    "statutory_due_dates",
    "subtract_business_days",
    "year_periods",
]

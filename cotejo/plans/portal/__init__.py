"""The open-data portal's records and API responses (the right side of the reconciliation)."""

from cotejo.plans.portal.current import open_data_upsert
from cotejo.plans.portal.history import fund_name_history, publication_lag
from cotejo.plans.portal.pulls import api_field_drift, paged_json_scan, pull_health
from cotejo.plans.portal.records import (
    delimited_round_trip,
    open_data_normalize,
    open_data_rejects,
)
from cotejo.plans.portal.revisions import portal_revisions

__all__ = [
    "api_field_drift",
    "delimited_round_trip",
    "fund_name_history",
    "open_data_normalize",
    "open_data_rejects",
    "open_data_upsert",
    "paged_json_scan",
    "portal_revisions",
    "publication_lag",
    "pull_health",
]

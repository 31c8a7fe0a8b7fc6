"""The fund report (the left side of the reconciliation) and data quality checks on its source warehouse."""

from cotejo.plans.warehouse.line_history import report_line_history
from cotejo.plans.warehouse.loads import (
    approx_load_delay_quantiles,
    late_warehouse_loads,
)
from cotejo.plans.warehouse.quality import defective_lines, orphan_facts
from cotejo.plans.warehouse.registry import (
    entity_transfer_groups,
    registry_duplicates,
    unregistered_funds,
)
from cotejo.plans.warehouse.report import fund_report, report_lines
from cotejo.plans.warehouse.stored_report import fund_report_export, fund_report_refresh

__all__ = [
    "approx_load_delay_quantiles",
    "defective_lines",
    "entity_transfer_groups",
    "fund_report",
    "fund_report_export",
    "fund_report_refresh",
    "late_warehouse_loads",
    "orphan_facts",
    "registry_duplicates",
    "report_line_history",
    "report_lines",
    "unregistered_funds",
]

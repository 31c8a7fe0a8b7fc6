"""Analyze each fund's daily time series: coverage, gaps and unit values."""

from cotejo.plans.series.gaps import (
    calendar_gaps,
    gap_spells,
    series_coverage,
    series_gaps,
    share_class_gaps,
    silent_funds,
)
from cotejo.plans.series.presence import (
    absent_cells,
    daily_completeness,
    presence_matrix,
)
from cotejo.plans.series.rollforward import fund_value_rollforward
from cotejo.plans.series.unit_values import gap_filled_series, unit_value_outliers

__all__ = [
    "absent_cells",
    "calendar_gaps",
    "daily_completeness",
    "fund_value_rollforward",
    "gap_filled_series",
    "gap_spells",
    "presence_matrix",
    "series_coverage",
    "series_gaps",
    "share_class_gaps",
    "silent_funds",
    "unit_value_outliers",
]

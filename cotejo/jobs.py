"""Job registry: all ``(spark, data_dir)`` functions exported by the domain packages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cotejo import models, streaming
from cotejo.plans import audit, calendars, portal, reconciliation, series, warehouse

JOB_MODULES = (
    audit,
    warehouse,
    portal,
    reconciliation,
    series,
    calendars,
    streaming,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

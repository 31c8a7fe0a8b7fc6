"""Lightweight ML models that separate routine noise from findings that need review."""

from cotejo.models.anomalies import measure_anomaly_model
from cotejo.models.clusters import fund_reporting_clusters
from cotejo.models.lateness import late_publication_model
from cotejo.models.linkage import probable_row_links
from cotejo.models.volumes import row_volume_forecast

__all__ = [
    "fund_reporting_clusters",
    "late_publication_model",
    "measure_anomaly_model",
    "probable_row_links",
    "row_volume_forecast",
]

"""Reconcile and audit a daily fund report between a warehouse and an open-data portal, on Spark.

Throughout the package the *left* side is the warehouse and the *right* side is the portal.
"""

__version__ = "0.1.0"

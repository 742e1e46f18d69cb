"""Spark-native analytics for marketplace order data.

Raw order, item, payment, review, buyer, seller and product tables are read with declared
schemas, cleaned without dropping problem rows, and shaped into a star schema. On top of it sit
daily/weekly/monthly KPIs, cohorts and funnels, anomaly detection with root causes, data-quality
checks, leakage-safe late-delivery features and models, and the table jobs around review labels
and the knowledge base. Every operator is a DataFrame -> DataFrame function on the public
PySpark API; nothing is collected to the driver except bounded model artefacts.
"""

from marketlens.settings import Settings

__all__ = ["Settings"]

"""Spark analytics for listed resource companies.

Dashboards (KPIs, charts, facet options and detail tables), the company roll-up, table
maintenance, validation, feed extraction and subscription state, all written as DataFrame
jobs over Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Race lap timing on Spark: ingestion, bronze, silver and gold tables, audits and analytics."""

__version__ = "0.1.0"

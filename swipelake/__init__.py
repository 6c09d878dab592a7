"""Ingestion, reporting and fraud analytics for card transactions on Apache Spark."""

"""Retail sales ETL, reporting and analytics on Apache Spark."""

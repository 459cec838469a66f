"""Retail-bank customer analytics on Apache Spark: medallion tables, KPIs, change feeds and models."""

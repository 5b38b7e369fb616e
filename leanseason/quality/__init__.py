"""Monitoring views, data quality tests and audits of landed and loaded data."""

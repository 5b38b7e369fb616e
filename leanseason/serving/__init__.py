"""Serving layer over the marts: filtered reads, situation tables, charts and exports."""

"""Readers and parsers for stored tables, landed API responses and downloaded files."""

"""Column expressions shared by all jobs: dates, exact rounding, bands, JSON and CSV text."""

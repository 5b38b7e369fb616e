"""Analyses built on the marts: real prices, gap filling, market risk and stressed-market clusters."""

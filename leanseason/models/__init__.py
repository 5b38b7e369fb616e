"""Fitted models: price index, seasonality, forecasts and crisis prediction."""

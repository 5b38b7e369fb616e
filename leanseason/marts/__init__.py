"""Core views and the price, indicator and risk marts, in warehouse and direct variants."""

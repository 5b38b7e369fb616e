"""Analytics on the request log of the read service."""

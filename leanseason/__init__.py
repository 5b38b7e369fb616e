"""Food price and food-security risk monitoring on Apache Spark."""

"""Short-term rental analytics on Apache Spark."""

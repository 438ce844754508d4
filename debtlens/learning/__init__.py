"""Models fitted across all entities with Spark ML."""

"""Native Spark SQL column expressions that work in both batch and streaming queries."""

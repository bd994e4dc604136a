"""A medallion lakehouse for health-record feeds, on Apache Spark."""

"""Models trained and applied on the cleansed records with Spark ML. Each takes `(spark, source)`."""

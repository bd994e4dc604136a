"""Read-only reports.

Each report takes `(spark, source)`. The source is either a built lakehouse, whose stored tables are
read, or a folder of raw batches, which are cleansed on the fly using the same rules.
"""

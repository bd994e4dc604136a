"""Structured Streaming jobs that update tables as new files arrive.

Each job takes `(spark, source, target, every)`. By default, it processes all available files,
stops, and returns its table; rerun it to pick up new files. Set `every` to a trigger interval, such
as "5 minutes", to keep it running. Late data is never dropped, and results do not depend on
micro-batch boundaries, arrival order or restarts.
"""

"""Structured Streaming jobs that maintain tables incrementally.

Each job takes ``(spark, source, output, every)``. By default it processes all available data,
stops, and returns its table. If ``every`` is a trigger interval, such as ``"1 minute"``, it keeps
running. A later run with the same ``output`` resumes from the checkpoint.

Duplicates and late data can arrive with unbounded delay, so no job uses a watermark or drops late
rows. Results are independent of arrival order, batch boundaries and restarts.
"""

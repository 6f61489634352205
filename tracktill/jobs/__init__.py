"""Batch jobs that maintain their own output tables.

Each job takes ``(spark, source, output)``, writes under ``output`` and returns its result.
``output`` defaults to a new directory under ``spark.checkpoint.dir``. Every job can be interrupted
at any point and safely rerun.
"""

"""Batch jobs and reports, one package per domain.

Functions that take ``(spark, data_dir)`` run a job on the input tables in that directory and return
its result. Any data they materialize is written to a new directory under ``spark.checkpoint.dir``.
"""

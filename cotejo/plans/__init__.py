"""Batch jobs for the fund audit, organized by subject area.

A job is a function of ``(spark, data_dir)`` that reads the input tables in ``data_dir`` and returns a DataFrame.
Jobs that write output also accept ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each job has an equivalent plain SQL query in an adjacent ``<job>.sql`` file, and tests check that the results match.
"""

"""Prebuilt jobs that run on a directory of stored tables; see :class:`kerbflow.sources.tables.Tables`.

Each job is a function of ``(spark, data_dir)`` that composes library components and returns a DataFrame.
Jobs that write datasets use a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains
equivalent DuckDB SQL queries for most jobs.
"""

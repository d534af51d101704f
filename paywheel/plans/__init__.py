"""Payroll jobs and reports.

Each has a core function that operates on DataFrames or tables, and a ``(spark, data_dir)`` entry point that runs it
on a directory of tables. Entry points write only to a sandbox.

A ``.sql`` file next to a module contains the DuckDB reference query for the job of the same name. The jobs don't use
these files; the tests compare job output against the query results.
"""

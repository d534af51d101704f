"""Structured Streaming versions of the loads and checks, for sources that deliver data throughout the month.

Payroll rows can arrive months late and must still be processed, so no stream has a watermark. Each ``start_`` function
accepts any streaming DataFrame. Functions taking ``(spark, data_dir)`` replay stored tables through them in a sandbox.
"""

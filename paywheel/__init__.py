"""Monthly payroll loading, backup and auditing on Apache Spark.

``paywheel.jobs`` lists every job that runs on a directory of tables; see the README for the underlying layers.
"""

__version__ = "0.2.0"

"""Whole jobs over a folder of tables.

Each public function takes a ``SparkSession`` and the folder holding the tables, reads what
it needs, and returns a DataFrame. Jobs that store results also take or create output
paths under the session's shared folder (``spark.checkpoint.dir``).
"""

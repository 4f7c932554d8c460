"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output overwrite their previous results in ``out_dir``. If it is not set, they create
a new directory under the cluster's shared directory. Each module has a ``<module>_sql`` counterpart
with a DuckDB SQL reference implementation that the tests compare the jobs against.
"""

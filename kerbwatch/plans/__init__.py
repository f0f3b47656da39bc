"""Entry points that run the library's jobs on an exported dataset.

Each function takes a SparkSession and the dataset directory and returns a DataFrame. The dataset
is read-only: jobs that write data get a new warehouse in the cluster's shared directory.
Each group has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""

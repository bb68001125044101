"""Predefined jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

The folder is either a warehouse or a directory of plain `<table name>.parquet` data. Jobs that write tables also
take `output`, the target warehouse, and do not modify the input unless both paths are the same.

Each module has a companion `_sql` module with equivalent DuckDB queries, and the tests compare their results.
"""

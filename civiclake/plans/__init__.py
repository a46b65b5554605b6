"""Predefined queries. Each takes a SparkSession and an extract folder and returns a DataFrame.

Queries that write tables also take `target`, the output folder. It defaults to a new folder under
`spark.checkpoint.dir`.
"""

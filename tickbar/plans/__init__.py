"""Queries and jobs over a folder of input tables.

Every function here takes a SparkSession and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a lazy DataFrame; jobs also write
their tables and return what they wrote, read back.
"""

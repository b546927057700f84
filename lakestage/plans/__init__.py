"""Batch pipelines, one package per domain.

In each package, `jobs` contains the entry points, which take a SparkSession and a directory of
tables. The sibling modules contain the DataFrame transformations that those entry points use.
"""

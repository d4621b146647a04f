"""Analyses organised by business domain.

Each module has transformations, which take and return DataFrames, and jobs, which take a SparkSession
and paths, read their inputs, write their outputs and return the main result.
"""

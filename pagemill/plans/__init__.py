"""Read-only reports.

Each report is a transformation of its input DataFrames, paired with an entry point that takes a
SparkSession and a data directory and reads those inputs.
"""

"""Batch jobs that write stores, archives, logs and exports.

Each job takes input DataFrames and output directories. A companion function takes a SparkSession
and a data directory, runs the job in a scratch directory and returns its output.
"""

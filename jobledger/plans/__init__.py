"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs write any output under `out_dir`, or to a new scratch directory if none is given.
"""

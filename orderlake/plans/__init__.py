"""Batch jobs and reports composed from the operators.

Functions named ``*(spark, base_dir, ...)`` read the warehouse's stored tables
from ``base_dir`` (one ``<table>.parquet`` per table) and return a DataFrame;
the rest take DataFrames.
"""

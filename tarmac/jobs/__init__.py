"""Batch jobs that modify a store.

Each job has a dry-run variant that takes ``(spark, data_dir)``. It runs the same job on a scratch
fork of the directory and returns the result, leaving the original unchanged.
"""

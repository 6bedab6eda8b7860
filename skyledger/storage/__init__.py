"""Parquet tables, job state and scratch space on any file system supported by Spark."""

"""Validation and normalisation of each source's raw rows, independent of storage."""

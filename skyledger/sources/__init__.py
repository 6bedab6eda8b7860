"""Readers and writers for the source file formats."""

"""Batch jobs that load, repair and export the warehouse. Each is safe to interrupt and rerun."""

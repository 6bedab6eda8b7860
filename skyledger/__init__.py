"""Skyledger: a Spark warehouse for daily weather and hourly air-quality measurements."""

__version__ = "0.1.0"

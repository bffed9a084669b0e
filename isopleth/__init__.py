"""Batch and streaming jobs for a weather station network, from file ingestion to forecasts and their explanations."""

__version__ = "0.1.0"

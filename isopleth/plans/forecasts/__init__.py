"""Forecast generation, presentation, explanation and verification."""

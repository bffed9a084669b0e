"""Data quality checks, drift detection and retraining decisions."""

"""Load, merge and extract jobs for the daily and hourly archives."""

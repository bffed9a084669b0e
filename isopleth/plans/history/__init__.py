"""Queries over historical weather observations."""

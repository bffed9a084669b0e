"""Reusable DataFrame operators for ordered, keyed observations."""

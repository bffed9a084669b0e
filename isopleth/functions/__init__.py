"""Column expressions for parsing, rounding, calendar features and display labels."""

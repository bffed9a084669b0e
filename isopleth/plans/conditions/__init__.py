"""Current conditions, bulletin parsing and human-readable weather labels."""

"""Sources: stored tables, streams over them, literal and generated tables."""

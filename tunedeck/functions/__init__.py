"""Column expressions over the log and the catalogue."""

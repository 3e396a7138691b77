"""Column expressions for event times, sliding windows, line parsing and report formatting."""

"""Read graphs from files and tables, and store results and state."""

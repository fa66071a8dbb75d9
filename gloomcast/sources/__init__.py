"""I/O for input tables, payloads, the data lake and remote services."""

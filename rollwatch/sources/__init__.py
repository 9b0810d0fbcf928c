"""I/O for CSV snapshots, the landing directory, input tables and stored results."""

"""Change history derived from the snapshot series, which the overwritten table does not retain."""

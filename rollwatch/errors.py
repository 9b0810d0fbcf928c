"""Custom exceptions and warnings raised by the jobs."""


class SnapshotError(ValueError):
    """A snapshot is missing or invalid, so nothing was published from it."""


class ConcurrentWriteError(RuntimeError):
    """Another job replaced a table while this one was writing, so nothing was committed."""


class ConvergenceWarning(RuntimeWarning):
    """Model fitting reached the iteration limit without converging."""

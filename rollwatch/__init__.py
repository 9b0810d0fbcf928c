"""Load dated CSV snapshots of an exclusion list into clean tables, and screen against them.

This module exports the steps of the refresh job. The other jobs are in ``rollwatch.plans`` and
``rollwatch.streaming``.
"""

from rollwatch.errors import ConcurrentWriteError, SnapshotError
from rollwatch.operators.columns import (
    coerce_dates,
    derive_key,
    normalize_columns,
    stamp_snapshot,
)
from rollwatch.operators.joins import enrich
from rollwatch.plans.authorities import authority_table
from rollwatch.plans.ingest.refresh import refresh
from rollwatch.session import build_session
from rollwatch.sources.inventory import list_files
from rollwatch.sources.landing import (
    latest_snapshot,
    list_snapshots,
    read_latest,
    write_snapshot,
)
from rollwatch.sources.lookup_text import lookup_from_text
from rollwatch.sources.publishing import open_table, publish_table
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.text_csv import read_text_csv

__all__ = [
    "ConcurrentWriteError",
    "SnapshotError",
    "StoredTable",
    "authority_table",
    "build_session",
    "coerce_dates",
    "derive_key",
    "enrich",
    "latest_snapshot",
    "list_files",
    "list_snapshots",
    "lookup_from_text",
    "normalize_columns",
    "open_table",
    "publish_table",
    "read_latest",
    "read_text_csv",
    "refresh",
    "stamp_snapshot",
    "write_snapshot",
]

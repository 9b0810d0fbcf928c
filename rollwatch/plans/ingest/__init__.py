"""Ingestion pipeline from download to published table: landing, refresh, archive and register."""

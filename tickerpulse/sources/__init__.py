"""Readers for the raw feeds, the ingest jobs that type and quarantine them, and writers."""

from tickerpulse.sources.store import TableStore, shared_root
from tickerpulse.sources.raw import RawTables

__all__ = ["TableStore", "shared_root", "RawTables"]

"""Scans, snapshot and window readers, text uploads and sinks."""

from audience_engine.sources.snapshots import read_by_business_date, read_lookback, read_snapshot
from audience_engine.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table", "read_snapshot", "read_lookback", "read_by_business_date"]

"""Readers for the change logs and writers for the ledger outputs."""

from ledgerline.sources.tables import Logs, read_logs, read_table

__all__ = ["Logs", "read_logs", "read_table"]

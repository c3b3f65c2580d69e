"""Receivables analytics on Spark: open items, aging, settlement, audits and table maintenance."""

from duebook.session import build_session
from duebook.sources.books import Books

__all__ = ["Books", "build_session"]

"""Spark analytics for a restaurant with a loyalty scheme and a pizza delivery service."""

from tillroll.session import build_session
from tillroll.sources.tables import SourceError, Tables, open_tables

__all__ = ["SourceError", "Tables", "build_session", "open_tables"]

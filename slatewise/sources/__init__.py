"""Readers of landed feeds and parsers of raw payloads."""

from slatewise.sources.tables import FEEDS, read_feed, read_feeds

__all__ = ["FEEDS", "read_feed", "read_feeds"]

"""Structured Streaming versions of the feed jobs (webhook settlement,
checkout settlement, device access requests)."""

"""Incrementally maintained tables. All updates are idempotent."""

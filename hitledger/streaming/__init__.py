"""Structured Streaming jobs that incrementally update stored tables from the live log feed.

Every job deduplicates redelivered messages, can be safely restarted at any point, and produces
the same tables regardless of micro-batch boundaries.
"""

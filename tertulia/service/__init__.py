"""Batch implementations of the chat service's per-request reads and writes."""

"""Structured Streaming jobs over messages, connections, pages, logs, samples and client actions.

Rows may arrive weeks late and must still be processed. A watermark would drop them, and without one
the executors' state store would grow unbounded. These jobs keep their state in warehouse tables
instead, and each micro-batch reads and rewrites only the partitions it affects. All writes are
idempotent, so replaying a batch after a failure never applies a change twice.
"""

"""Structured Streaming jobs.

Transfers can arrive arbitrarily late, so no watermark can safely finalize a group. State is
therefore kept on disk, in Spark's state store or in persisted tables. Each micro-batch is committed
under its batch ID, so replaying it after a restart is idempotent.
"""

"""Structured Streaming jobs over the landing and payload streams.

Every stream keeps its progress in a checkpoint folder below the session's
shared work folder and writes its results idempotently (each micro-batch
writes a version keyed by its batch id), so a stream stopped at any point
and restarted from its checkpoint neither loses nor repeats data.
"""

"""Structured Streaming forms of the incremental jobs.

Each job reads new files as they land, keeps its progress in a checkpoint under
the shared folder, and writes through a sink that survives a restart: the
file sink's own commit log, or a ``foreachBatch`` writer whose output is
idempotent per micro-batch.
"""

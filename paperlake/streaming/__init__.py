"""Checkpointed Structured Streaming versions of the ingest and feature jobs.

Every stream reads files as they arrive in a folder (Spark's file source
records the files it has processed in the checkpoint, so a restart handles
only new files), runs the same operators as the batch jobs, and writes each
micro-batch under ``batch=<id>`` with overwrite, so a batch replayed after a
failure replaces its own output instead of duplicating it.
"""

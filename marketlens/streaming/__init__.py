"""Structured Streaming jobs: incremental daily counts, latest-review upserts, append-once labels.

Every stream keeps its progress in a checkpoint folder and writes each micro-batch to a folder
named by its batch id with overwrite, so a replayed batch after a restart replaces its own
output instead of adding to it.
"""

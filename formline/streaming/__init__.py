"""Structured Streaming jobs that update tables incrementally.

The streams share their transformations with the batch jobs. None uses a watermark, so late data is always processed.
Progress is checkpointed under the output folder and all writes are idempotent, so a restart neither loses nor
duplicates rows.
"""

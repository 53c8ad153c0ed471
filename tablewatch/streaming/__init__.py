"""Streaming and incremental forms of the monitor's jobs.

Structured Streaming queries read arriving files and keep their progress in a
checkpoint folder, so a restarted query resumes where it stopped without
reading a file twice. Sinks are idempotent per micro-batch: a batch that is
executed again after a failure rewrites or skips exactly what it wrote before.
"""

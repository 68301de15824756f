"""Structured Streaming jobs that incrementally update stored tables.

Each ``*_writer`` takes a stream and an output directory, and returns a ``DataStreamWriter`` that can be started
with any trigger. Each ``stream_*`` function runs a writer over all available data and returns the result.

Log lines can be days late, backlogs arrive out of order, and every row must be counted, so no job uses a watermark.
History is persisted in tables instead, and each micro-batch reads only the time ranges it affects.
Writes are idempotent by batch ID, so a batch can safely be replayed after a failure.
"""

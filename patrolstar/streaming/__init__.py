"""Structured Streaming jobs over the landing manifest.

The manifest of arriving files is read as a file stream (each new manifest
file is new input) and processed with `trigger(availableNow=True)`: all
files available now, then stop.  Progress and state live in checkpoints,
so a stopped job resumes without losing or repeating deliveries.  No
watermark is used: a revision of an old month is always accepted.
"""

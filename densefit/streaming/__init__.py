"""Structured Streaming jobs.

Each job takes a streaming DataFrame, stores its checkpoint next to its output, and returns the running query.
When restarted on the same output, it resumes without losing or duplicating rows. ``every`` is a trigger
interval such as ``"1 minute"``; if omitted, the query processes all available data and stops.
"""

"""Structured Streaming jobs that update tables incrementally as data arrives.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Each job can be stopped at any
time and restarted on the same warehouse without losing or duplicating rows.
"""

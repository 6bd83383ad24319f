"""Structured Streaming jobs that keep series, monitors and the current forecast up to date.

Facts can arrive months late and must not be dropped, so no watermarks are used. Each job produces
the same table as its batch equivalent, regardless of row order or micro-batch boundaries.
"""

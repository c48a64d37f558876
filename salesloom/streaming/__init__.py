"""Structured Streaming jobs that read files from a landing directory.

No job uses a watermark: updates and order lines may arrive months late and must not be dropped.
"""

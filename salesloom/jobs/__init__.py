"""Batch jobs that read sources, apply operators and publish to the data lake."""

"""Batch jobs that run operators and persist their results. They are safe to interrupt and rerun."""

"""Batch jobs that update persisted state. Each is safe to interrupt at any point and rerun."""

"""Batch jobs that modify a store: the full refresh, its steps, and incremental maintenance."""

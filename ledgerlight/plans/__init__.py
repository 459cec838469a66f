"""Batch jobs that maintain persisted tables. Each job is safe to rerun after an interruption."""

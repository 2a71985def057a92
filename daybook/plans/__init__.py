"""Batch jobs that keep a lake's tables up to date. Each is safe to rerun after an interruption at any point."""

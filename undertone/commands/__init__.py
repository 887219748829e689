"""Scheduler and CLI entry points that take data and store directory paths."""

"""Batch jobs that apply operators and commit the results to a store."""

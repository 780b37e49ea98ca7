"""Batch jobs that chain operators and write to the warehouse."""

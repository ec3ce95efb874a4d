"""Batch jobs that read inputs, combine operators and write their results."""

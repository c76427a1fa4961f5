"""Batch jobs that read their inputs, apply operators and write the results. All are safe to rerun."""

"""Batch jobs that read input folders, apply the operators and write the results to a `Store`."""

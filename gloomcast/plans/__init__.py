"""Batch jobs that compose operators and write the results to a data lake."""

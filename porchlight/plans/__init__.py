"""Batch jobs that compose operators, validate the results, and write tables and reports."""

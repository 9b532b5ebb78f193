"""Batch jobs that write to the given output directories. All jobs are safe to rerun."""

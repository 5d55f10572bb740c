"""Batch jobs that maintain tables and files in an output folder and are safe to rerun."""

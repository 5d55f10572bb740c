"""Readers and writers for the monitor's input and output files and tables."""

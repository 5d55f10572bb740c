"""Structured Streaming jobs over inbox folders.

Each job processes all available data, stops, and resumes from its checkpoint on the next call. None sets a
watermark: pages can arrive days late, and late rows must update the result instead of being dropped.
"""

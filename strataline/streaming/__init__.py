"""Structured Streaming jobs. None of them sets a watermark, because late data must never be dropped.

Each job takes a streaming DataFrame, processes all available data, and returns its output table. When rerun with
the same output folder, it resumes from its checkpoint.
"""

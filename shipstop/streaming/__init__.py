"""Structured Streaming jobs that incrementally process new files in a table.

Each job processes all available data and then returns its result table. When rerun with the same
destination, it resumes from its checkpoint. Late data is never dropped, so there are no
watermarks. Instead, each micro-batch reads only the part of the stored history that its rows can
affect.
"""

"""Structured Streaming jobs over appended raw-load and landed-page files.

Each job reads a folder as a file stream, keeps its progress in a
checkpoint folder, and writes its results with idempotent per-batch steps,
so a stopped job restarts where it left off and a replayed batch changes
nothing.
"""

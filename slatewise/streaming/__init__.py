"""Incremental refreshes with Structured Streaming.

Feeds are read as file streams.  What they change is kept in dated tables (``tables``) or, where a lookup may
arrive later than the rows that need it, logged as delivered (``common``).  Stream offsets live in a checkpoint,
so a stopped or failed refresh resumes without loss or repetition.
"""

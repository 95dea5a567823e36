"""Structured Streaming jobs that update their results incrementally.

Each job reads the tables in a Parquet directory as file streams and stores its checkpoint, state and
results under ``output``. Restarting with the same directory resumes without data loss or duplicates.
No job sets a watermark: markers and notifications can arrive months late, and results must not depend
on arrival order or micro-batch boundaries.
"""

"""Structured Streaming jobs. Each processes all available data, updates its stored tables and stops.

Rerunning a job resumes from its checkpoint. No job uses a watermark, because late data must never be dropped.
Without one, Spark's state store would grow without bound, so each job keeps its state in its tables instead.
Results are independent of batch order and batch boundaries.
"""

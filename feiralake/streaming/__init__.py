"""Structured Streaming jobs that update tables incrementally.

With a trigger `interval`, a job runs until stopped. Without one, it processes all available data
and returns. In both cases, the next run resumes from the checkpoint.
"""

"""Structured Streaming jobs.

Each job processes the available input, commits each micro-batch to stored tables, and stops. The
next run resumes from its checkpoint. Replaying a batch after a failure is idempotent, and results
do not depend on arrival order or batch size.
"""

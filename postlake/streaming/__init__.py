"""Structured Streaming jobs for the post stream.

Each job takes a stream of records, an output path and a checkpoint path, and returns the running query.
Restarting a job with the same paths resumes it from its checkpoint. Results do not depend on
micro-batch boundaries.
"""

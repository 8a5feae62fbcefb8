"""Structured Streaming forms of the jobs: stored tables updated per micro-batch with exactly-once
commits, resumable copies, running totals and event-time rankings."""

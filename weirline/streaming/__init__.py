"""Fault-tolerant Structured Streaming jobs that produce the same results across stops, crashes and restarts."""

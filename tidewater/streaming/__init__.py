"""Structured Streaming versions of the loads: batch folders processed as they arrive."""

"""Structured Streaming jobs.

Every sink is idempotent per micro-batch (a replayed batch rewrites exactly
the partitions it wrote before), and progress lives in a checkpoint folder,
so a stopped query resumes without loss or duplicates.
"""

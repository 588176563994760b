"""Structured Streaming jobs that keep core tables, marts and KPIs current.

Raw tables arrive as streams of files. Each job checkpoints its progress in
a checkpoint folder, and every sink write is idempotent per micro-batch, so
a job stopped at any point and started again resumes without losing or
repeating rows.
"""

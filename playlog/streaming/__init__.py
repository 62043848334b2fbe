"""Structured Streaming jobs that keep the plays table and its aggregates current as records arrive.

Every job reads an append-only source (new Parquet files of raw history, or
export files landing in a folder), keeps its progress and state in a
checkpoint folder, and writes idempotently per micro-batch, so a job stopped
at any point resumes without losing or repeating rows.
"""

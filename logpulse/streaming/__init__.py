"""Structured Streaming versions of the ingest, monitoring and scaling jobs.

Sources are folders that receive files (Parquet) as logs are uploaded; every
job keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off and every input row is counted exactly once.
"""

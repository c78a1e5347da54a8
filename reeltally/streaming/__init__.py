"""Structured Streaming jobs that keep the data product and its monitors up to date.

Ratings can arrive months late and must still be counted, so no watermark can safely evict their
state. Where the published table already holds everything a job needs, it serves as the job's state.
Jobs whose state is much larger than their updates use Spark's disk-backed state store.
"""

"""Structured Streaming jobs that update tables as new Parquet files arrive.

Claims can arrive months late and must still be included, so no stream uses a watermark.
"""

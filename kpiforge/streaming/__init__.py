"""Structured Streaming jobs: incremental upserts of cleaned tables and a live daily-active table."""

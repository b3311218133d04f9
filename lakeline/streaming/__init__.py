"""Structured Streaming jobs: incremental ingestion and incrementally maintained layers."""

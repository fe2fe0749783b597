"""Structured Streaming jobs: telemetry and target ingestion and hourly wind with a lateness window."""

"""Incremental loads as Structured Streaming jobs: landing files to bronze, bronze to staging, staging to silver."""

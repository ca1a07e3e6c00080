"""Structured Streaming jobs and incremental, restartable refreshes."""

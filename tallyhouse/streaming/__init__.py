"""Structured Streaming jobs that update warehouse tables with exactly-once semantics across restarts."""

"""Structured Streaming jobs: stateful speeds, alert logs, live tables and index feeds."""

"""Structured Streaming jobs: topic reading, landing, publishing and real-time scoring."""

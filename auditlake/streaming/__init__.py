"""Structured Streaming jobs that append each landed file's mapped rows exactly once."""

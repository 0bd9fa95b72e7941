"""Structured Streaming jobs that keep usage tables current from delivered session files."""

"""Structured Streaming jobs for the live packet feed and rotating logs."""

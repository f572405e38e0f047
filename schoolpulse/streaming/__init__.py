"""Keeping report tables current as rows arrive, with Structured Streaming."""

"""Structured Streaming and incremental jobs over readings and gateway lines."""

"""Counting JSON events per minute and type, in batch and with Structured Streaming."""

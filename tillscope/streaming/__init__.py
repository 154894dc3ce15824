"""Structured Streaming jobs over the live till feeds."""

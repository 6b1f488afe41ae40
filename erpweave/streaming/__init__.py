"""Structured Streaming jobs over arriving change documents and order items."""

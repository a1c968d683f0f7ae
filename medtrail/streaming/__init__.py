"""Delivery store and Structured Streaming jobs over arriving claim files."""

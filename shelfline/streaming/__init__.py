"""Structured Streaming loads: feed and price files picked up as they arrive."""

"""Structured Streaming helpers: file sources, sinks and bounded runs."""

"""Incremental table updates from file sources using Structured Streaming."""

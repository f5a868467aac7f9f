"""Structured Streaming sources, aggregates and checkpointed sinks."""

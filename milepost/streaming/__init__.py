"""Structured Streaming jobs. Each `start_*` function takes a stream and a `StreamRun` and returns its queries."""

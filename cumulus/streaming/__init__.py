"""Structured Streaming jobs over the hit stream: decode and quarantine,
enrich with IP locations, event-time windows and sessions, and sinks that a
restart or a replayed micro-batch never doubles."""

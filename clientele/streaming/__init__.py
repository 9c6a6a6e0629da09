"""Incremental jobs over invoice lines read as a Structured Streaming source."""

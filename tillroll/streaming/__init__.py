"""Structured Streaming jobs over invoice-line files arriving in a landing folder."""

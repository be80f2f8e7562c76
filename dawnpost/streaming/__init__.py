"""Tables updated incrementally by Structured Streaming as records and API responses arrive."""

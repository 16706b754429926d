"""Structured Streaming ingestion: payloads into Bronze, order documents into staging."""

__all__ = [
]

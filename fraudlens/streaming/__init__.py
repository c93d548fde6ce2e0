"""Structured Streaming landing of decision messages."""

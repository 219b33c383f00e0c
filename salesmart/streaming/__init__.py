"""Interaction-event processing, written once for batch and Structured Streaming."""

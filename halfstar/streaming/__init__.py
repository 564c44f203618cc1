"""Structured Streaming jobs that process the incoming ratings feed."""

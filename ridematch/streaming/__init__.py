"""Streaming of the ride matching engine."""

"""Operators of the ride matching engine."""

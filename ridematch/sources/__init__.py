"""Sources of the ride matching engine."""
